"""Tests for the cleaning functions on fixed and random inputs. All malformed values are synthetic."""

import random
import re
import unicodedata
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    month_number,
    month_period,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    format_year_month,
)
from orderloom.functions.numbers import canonical_id, money_product, number_or_zero
from orderloom.functions.scripts import damaged_form, latin_spellings
from orderloom.functions.text import full_name, match_key, phone_key, title_case
from orderloom.sources.tables import create_small_dataframe
from tests.support import collect_rows, settings

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def apply(spark, column_fn, texts):
    df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


def random_numbers(count=3000):
    rng = random.Random(1)

    def generate_digits():
        alphabet = rng.choice(["0123456789", "09", "9", "0", "45"])
        return "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 14, 19, 25])))

    def generate_number():
        exponent = rng.choice(
            ["", "", f"e{rng.randint(-30, 30)}", f"E+{rng.randint(0, 20)}"]
        )
        return (
            rng.choice(["", "", "-", "+", " "])
            + generate_digits()
            + rng.choice(["", "."])
            + generate_digits()
            + exponent
        )

    return [
        generate_number() + rng.choice(["", "", "", "\u2003", "D"])
        for _ in range(count)
    ]


def test_match_key(spark):
    expected = {
        None: "",
        " \t": "",
        "Café  Acme": "cafe acme",
        "CAFE\u0301\u00a0\nACME ": "cafe acme",
        "Straße ẞ Æ Œ Þ Ø Ł Đ Ð ı İ": "strasse ss ae oe th o l d d i i",
        "Ǽ Ǿ Việt": "ae o viet",
        "‘O’Neil’ “x” a–b—c": "'o'neil' \"x\" a-b--c",
        "caf?": "caf?",
        "ЙОГУРТ и\u0306 ガ ά": "йогурт и\u0306 ガ ά",
    }
    assert apply(spark, match_key, expected) == expected


def test_match_key_ignores_case_and_unicode_composition_and_is_idempotent(spark):
    letters = [
        chr(code)
        for code in [
            *range(0xC0, 0x250),
            *range(0x1E00, 0x1E96),
            *range(0x1EA0, 0x1EFA),
        ]
    ]
    accented = [
        letter for letter in letters if len(unicodedata.normalize("NFD", letter)) > 1
    ]
    variants = {
        letter: [letter.upper(), letter.lower(), unicodedata.normalize("NFD", letter)]
        for letter in accented
    }
    keys = apply(
        spark,
        match_key,
        {*letters, *(variant for group in variants.values() for variant in group)},
    )
    for letter, group in variants.items():
        assert {keys[variant] for variant in group} == {keys[letter]}
    assert all(
        key == renormalized
        for key, renormalized in apply(spark, match_key, set(keys.values())).items()
    )


def test_title_case(spark):
    expected = {
        "zoe o'neil-park": "Zoe O'Neil-Park",
        "a1b": "A1B",
        "?ric иван": "?Ric Иван",
        "12": "12",
        None: None,
    }
    assert apply(spark, title_case, expected) == expected


def test_full_name_requires_both_parts(spark):
    expected = {"Ruiz": "Ana Ruiz", " ": "Ana  ", "": None, None: None}
    assert (
        apply(spark, lambda last_name: full_name(F.lit("Ana"), last_name), expected)
        == expected
    )


def test_phone_key_rejects_partial_numbers_and_placeholders(spark):
    expected = {
        "(555) 010-0": "5550100",
        "0000001": "0000001",
        "555-010": None,
        "000-000-0000": None,
        None: None,
    }
    assert apply(spark, phone_key, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_canonical_id(spark, ansi):
    expected = {
        None: "",
        " ": "",
        "27.0": "27",
        "\u00a0027\n": "27",
        "2.70E+1": "27",
        "1e3": "1000",
        "-3.9": "-3",
        "-0.5": "0",
        "0." + "9" * 50: "0",
        "0" * 60 + "7": "7",
        "1e-99999999999999999999": "0",
        "0e99999999999999999999": "0",
        "9223372036854775807.9": "9223372036854775807",
        "-9223372036854775808": "-9223372036854775808",
        " 9223372036854775808.0": "9223372036854775808.0",
        **{
            text: text
            for text in [
                "9007199254740993",
                "12D",
                "1f",
                "ACME",
                "1e400",
                ".",
                "e5",
                "NaN",
                "٢٧",
                "1 2",
            ]
        },
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, canonical_id, expected) == expected


def test_canonical_id_matches_exact_arithmetic(spark):
    def compute_expected(text):
        text = text.strip()
        fits_bigint = (
            DECIMAL_PATTERN.fullmatch(text) and -(2**63) <= int(Fraction(text)) < 2**63
        )
        return str(int(Fraction(text))) if fits_bigint else text

    texts = random_numbers()
    assert apply(spark, canonical_id, texts) == {
        text: compute_expected(text) for text in texts
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_or_zero(spark, ansi):
    valid_cases = {
        ".5": "0.5",
        "7.": "7",
        " +4\t": "4",
        "1e1": "10",
        "19.989999771118164": "19.99",
        "-0.00005": "-0.0001",
    }
    zero_cases = [
        None,
        "",
        "12,50",
        "$8.00",
        "12D",
        "NaN",
        "Infinity",
        "1e14",
        "1e2147483647",
        "1e-999999999",
        "0e50",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(zero_cases, 0)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, number_or_zero, expected) == expected


def test_number_or_zero_matches_exact_arithmetic(spark):
    def compute_expected(text):
        value = Fraction(text.strip()) if DECIMAL_PATTERN.fullmatch(text.strip()) else 0
        magnitude = Fraction(int(abs(value) * 10**4 + Fraction(1, 2)), 10**4)
        return 0 if magnitude >= 10**14 else magnitude if value > 0 else -magnitude

    texts = random_numbers()
    actual = {
        text: Fraction(value)
        for text, value in apply(spark, number_or_zero, texts).items()
    }
    assert actual == {text: compute_expected(text) for text in texts}


def test_money_product_preserves_eight_decimal_places(spark):
    df = create_small_dataframe(
        spark,
        [(Decimal("12345678.00000001"), 3)],
        "amount decimal(37,8), copies bigint",
    )
    assert df.select(money_product(F.col("amount"), F.col("copies"))).first()[
        0
    ] == Decimal("37037034.00000003")


def test_parse_timestamp_lenient(spark):
    valid_cases = {
        "2021-02-06": datetime(2021, 2, 6),
        "6/02/2021": datetime(2021, 2, 6),
        "\u00a006/2/2021T23:59:59\n": datetime(2021, 2, 6, 23, 59, 59),
        " 2018-11-04 00:30:00 ": datetime(2018, 11, 4, 0, 30),
        "29/2/2020": datetime(2020, 2, 29),
        "1582-10-10": datetime(1582, 10, 10),
    }
    out_of_range = [
        "12/25/2021",
        "31/02/2022",
        "2021-02-29",
        "2021-02-06 24:00:00",
        "1/1/2021 00:00:60",
        "0000-01-01",
    ]
    malformed = [
        None,
        "",
        "tbd",
        "2021",
        "2021-2-6",
        "6/2/21",
        "2021-02-06 10:00",
        "2021-02-06  10:00:00",
        "2021-02-06Z",
    ]
    expected = valid_cases | dict.fromkeys(out_of_range + malformed)
    assert apply(spark, parse_timestamp_lenient, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_strict_preserves_nulls_and_raises_on_invalid_input(
    spark, ansi
):
    def parse(text):
        return parse_timestamp_strict(text, "orders.date")

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, parse, [None, "2021-02-06"]) == {
            None: None,
            "2021-02-06": datetime(2021, 2, 6),
        }
        with pytest.raises(
            Exception, match="Cannot read orders.date as timestamp_ntz: soon"
        ):
            apply(spark, parse, ["soon"])


def test_year_month_formatting(spark):
    expected = {
        "2020-12-31 23:59:59": "2020-12",
        "2021-01-01 00:00:00": "2021-01",
        "0099-03-01": "0099-03",
    }
    assert (
        apply(spark, lambda text: month_period(text.cast("timestamp_ntz")), expected)
        == expected
    )
    assert (
        apply(
            spark,
            lambda text: format_year_month(month_number(text.cast("timestamp_ntz"))),
            expected,
        )
        == expected
    )


def test_damaged_form(spark):
    expected = {
        "CAFE\u0301\u00a0 Brol": "caf? brol",
        "Straße – Ōe": "stra?e – ?e",
        "q\u0301": "q\u0301",
        None: None,
    }
    assert apply(spark, damaged_form, expected) == expected


def test_latin_spellings(spark):
    expected = {
        "цех йод ltd": ("tsekh iod ltd", "ceh jod ltd"),
        "φάρος": ("pharos", "faros"),
        "ガシツ すし フジ": ("gashitsu sushi huzi", "gashitsu sushi fuji"),
        "コーヒー": ("kohi", "ko-hi-"),
        "한강": ("hangang", "hangang"),
        "東京 caf?": ("東京 caf?", "東京 caf?"),
    }
    assert apply(spark, latin_spellings, expected) == expected
