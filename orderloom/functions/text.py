"""Column functions for names and free text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII replacements for letters and punctuation that Unicode does not decompose into a base letter and an accent.
ASCII_SPELLINGS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "þ": "th",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ð": "d",
    "ı": "i",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "–": "-",
    "—": "--",
}
ACCENTED_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def _build_ascii_folding_table() -> dict[str, str]:
    """Map each lowercase accented Latin letter, and each character in `ASCII_SPELLINGS`, to its folded form."""
    table = dict(ASCII_SPELLINGS)
    for block in ACCENTED_LATIN_BLOCKS:
        for letter in map(chr, block):
            base, *accents = unicodedata.normalize("NFD", letter)
            if accents and letter.islower():
                table[letter] = ASCII_SPELLINGS.get(base, base)
    return table


_ASCII_FOLDING_TABLE = _build_ascii_folding_table()
_SINGLE_CHAR_FOLDS = {
    char: replacement
    for char, replacement in _ASCII_FOLDING_TABLE.items()
    if len(replacement) == 1
}
_MULTI_CHAR_FOLDS = {
    char: replacement
    for char, replacement in _ASCII_FOLDING_TABLE.items()
    if len(replacement) > 1
}


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def is_ascii(text: Column) -> Column:
    """Check whether the text is all ASCII, which lets most names skip Unicode processing."""
    return F.octet_length(text) == F.length(text)


def match_key(name: Column) -> Column:
    """Build a name's match key by lowercasing it, folding Latin accents and normalising whitespace.

    Other scripts and punctuation are kept. A null name returns an empty string.
    """
    folded = F.regexp_replace(F.lower(name), r"(?<=\p{IsLatin})\p{M}+", "")
    folded = F.translate(
        folded, "".join(_SINGLE_CHAR_FOLDS), "".join(_SINGLE_CHAR_FOLDS.values())
    )
    for char, replacement in _MULTI_CHAR_FOLDS.items():
        folded = F.replace(folded, F.lit(char), F.lit(replacement))
    return F.coalesce(
        normalize_whitespace(F.when(is_ascii(name), F.lower(name)).otherwise(folded)),
        F.lit(""),
    )


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null or empty."""
    return F.concat(null_if_empty(first_name), F.lit(" "), null_if_empty(last_name))


def title_case(text: Column) -> Column:
    """Uppercase each letter that starts the text or follows a non-letter: "o'neil-park" becomes "O'Neil-Park"."""
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+\P{L}*"), 0)
    capitalised = F.transform(
        words, lambda word: F.overlay(word, F.upper(F.substring(word, 1, 1)), 1, 1)
    )
    return F.concat(
        F.regexp_extract(text, r"\A\P{L}*", 0), F.array_join(capitalised, "")
    )


def phone_key(phone: Column) -> Column:
    """The digits of a phone number; null for fragments of under seven digits and placeholders like 000-000-0000."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(digits.rlike(r"\A(?=[0-9]{7})([0-9])\1*+[0-9]"), digits)


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, without padding."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity (intersection over union) of two arrays, or 0 if both are empty."""
    return F.array_size(F.array_intersect(a, b)) / F.greatest(
        F.array_size(F.array_union(a, b)), F.lit(1)
    )
