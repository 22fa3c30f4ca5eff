"""Column functions for inconsistently formatted ids and amounts. Money stays an exact decimal until presentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderloom.functions.text import strip

NUMBER = "decimal(18,4)"
# One digit below Spark's maximum precision: at 38, adding or subtracting two amounts would lose a decimal place.
MONEY = "decimal(37,8)"

INTEGER_PATTERN = r"(?U)\A\s*+[+-]?[0-9]++\s*+\z"
DECIMAL_PATTERN = (
    r"(?U)\A\s*+(?<sign>[+-]?)(?=\.?[0-9])(?<whole>[0-9]*+)\.?(?<fraction>[0-9]*+)"
    r"(?:[eE](?<powerSign>[+-]?)0*(?<power>[0-9]{1,9}+)[0-9]*+)?\s*+\z"
)
# Fast path: these formats cover nearly all values and need no further validation.
_SIMPLE_ID_PATTERN = r"\A[1-9][0-9]{0,17}(?:\.0)?\z"
_SIMPLE_NUMBER_PATTERN = r"\A[0-9]{1,13}(?:\.[0-9]*+)?\z"
# Detect underflow and overflow from the exponent, because expanding such numbers could stall or fail a task.
_UNDERFLOW_PATTERN = r"\A[^1-9]*[eE]|[eE]-0*+[0-9]{7}"
_OVERFLOW_PATTERN = r"[^1-9eE]*+[1-9][^eE]*+[eE]\+?0*+[0-9]{7}"


def _parse_integer_part(decimal_text: Column) -> Column:
    """Return the integer part of a decimal string as a long, or null on overflow.

    The decimal point is shifted with string operations, because any numeric type would round a long enough number.
    """
    digits = F.regexp_replace(
        decimal_text, DECIMAL_PATTERN, "${sign}00${whole}${fraction}"
    )
    point_position = F.length(
        F.regexp_replace(decimal_text, DECIMAL_PATTERN, "${sign}00${whole}")
    )
    exponent = F.regexp_replace(
        decimal_text, DECIMAL_PATTERN, "${powerSign}0${power}"
    ).cast("int")
    integer_length = F.least(
        F.greatest(point_position + exponent, F.lit(2)), F.length(decimal_text) + 22
    )
    return F.rpad(digits, integer_length, "0").try_cast("long")


def canonical_id(raw: Column) -> Column:
    """Normalise an id: '27.0', '027' and '2.7E+1' all become '27'. Non-numeric ids are trimmed and null becomes ''."""
    numeric_id = F.when(
        raw.rlike(_SIMPLE_ID_PATTERN), F.substring_index(raw, ".", 1)
    ).when(raw.rlike(DECIMAL_PATTERN), _parse_integer_part(raw).cast("string"))
    return F.coalesce(numeric_id, strip(raw), F.lit(""))


def id_as_text(value: Column) -> Column:
    """Cast an already clean id to a string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def parse_number(raw: Column) -> Column:
    """Parse a decimal string, rounding to four places. Return null for invalid input or magnitudes of 10^14 or more."""
    fallback = F.when(raw.rlike(_UNDERFLOW_PATTERN), F.lit(0).cast(NUMBER)).otherwise(
        strip(raw).try_cast(NUMBER)
    )
    is_number = raw.rlike(rf"\A(?!{_OVERFLOW_PATTERN}){DECIMAL_PATTERN}")
    return F.when(raw.rlike(_SIMPLE_NUMBER_PATTERN), raw.cast(NUMBER)).when(
        is_number, fallback
    )


def number_or_zero(value: Column, is_text: bool = True) -> Column:
    """Convert a price, quantity or fee to a four-place decimal, defaulting to 0 if it is null or invalid."""
    return F.coalesce(
        parse_number(value) if is_text else value.try_cast(NUMBER),
        F.lit(0).cast(NUMBER),
    )


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def money_product(amount: Column, factor: Column) -> Column:
    """Multiply exactly to eight decimal places. Uses cents because Spark reduces high-precision products to scale 6."""
    return (amount * 100 * factor).cast("decimal(34,6)") * F.lit("0.01").cast(
        "decimal(2,2)"
    )


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null unless `total` is positive."""
    return F.when(total > 0, 100 * part.cast("double") / total.cast("double"))


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for charting and comparison tools."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
