"""Column functions that need Unicode normalisation, which Spark lacks. Each is a vectorised pandas UDF."""

import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_whitespace

# Latin transliterations of Cyrillic and Greek letters. Where two are common, the format is default/alternative.
ALPHABETS = (
    "а=a б=b в=v г=g ґ=g д=d ђ=dj/d е=e ё=io/e є=ie/je ж=zh/z з=z и=i і=i ї=yi/ji й=i/j ј=j к=k л=l љ=lj м=m н=n "
    "њ=nj о=o п=p р=r с=s т=t ћ=tsh/c у=u ў=u ф=f х=kh/h ц=ts/c ч=ch/c џ=dzh/dz ш=sh/s щ=shch/sc ъ='/ ы=y ь='/ э=e "
    "ю=iu/ju я=ia/ja "
    "α=a β=b/v γ=g δ=d ε=e ζ=z η=e/i θ=th ι=i κ=k λ=l μ=m ν=n ξ=x ο=o π=p ρ=r σ=s ς=s τ=t υ=u/y φ=ph/f χ=kh/ch "
    "ψ=ps ω=o"
)
# Ethiopic, Cherokee, hiragana, katakana and Hangul: the last word of a character's Unicode name is its romanisation.
SYLLABARIES = (
    range(0x1200, 0x135B),
    range(0xAB70, 0xABC0),
    range(0x3041, 0x3097),
    range(0x30A1, 0x30FB),
    range(0xAC00, 0xD7A4),
)
# Default and Hepburn overrides for kana whose romanisation differs from their Unicode name.
DEFAULT_KANA_SPELLINGS = {"si": "shi", "ti": "chi", "tu": "tsu"}
HEPBURN = {**DEFAULT_KANA_SPELLINGS, "hu": "fu", "zi": "ji"}
# The kana long-vowel mark is dropped by default and becomes a hyphen in the alternative transliteration.
LONG_VOWEL = "ー=/-"


@cache
def _build_transliteration_tables() -> tuple[dict[int, str], dict[int, str]]:
    """Build the `str.translate` tables for the default and alternative transliterations."""
    default_table, alt_table = {}, {}
    for entry in (*ALPHABETS.split(), LONG_VOWEL):
        letter, spellings = entry.split("=")
        default_table[ord(letter)], alt_table[ord(letter)] = (
            spellings.split("/")[0],
            spellings.split("/")[-1],
        )
    for code in (code for block in SYLLABARIES for code in block):
        if name := unicodedata.name(chr(code), "").lower():
            syllable = default_table[code] = alt_table[code] = name.split()[-1]
            if name.startswith(("hiragana", "katakana")):
                default_table[code], alt_table[code] = DEFAULT_KANA_SPELLINGS.get(
                    syllable, syllable
                ), HEPBURN.get(syllable, syllable)
    return default_table, alt_table


def latin_spellings(key: Column) -> Column:
    """Transliterate a match key to Latin script, returning a struct of its `usual` and `alternative` spellings.

    Scripts that are logographic or omit vowels, such as Chinese and Arabic, are not transliterated.
    """
    default_table, alt_table = _build_transliteration_tables()

    @F.pandas_udf("usual string, alternative string")
    def transliterate(keys: pd.Series) -> pd.DataFrame:
        def apply_table(table: dict[int, str]) -> pd.Series:
            # The second pass handles accented letters, such as the Greek ά, after decomposition.
            transliterated = (
                keys.str.normalize("NFKC")
                .str.translate(table)
                .str.normalize("NFD")
                .str.translate(table)
            )
            return transliterated.str.replace(r"[\u0300-\u036f]", "", regex=True)

        return pd.DataFrame(
            {"usual": apply_table(default_table), "alternative": apply_table(alt_table)}
        )

    return transliterate(key)


def damaged_form(name: Column) -> Column:
    """Simulate a lossy export by replacing non-ASCII letters with '?', then lowercase and normalise whitespace."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return normalize_whitespace(
        F.lower(F.regexp_replace(normalize_nfc(name), r"[\p{L}&&\P{ASCII}]", "?"))
    )
