"""Column functions for dates. Timestamps are `timestamp_ntz`, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_FIRST = r"(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})"
_DAY_FIRST = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
_TIME = r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
_LENIENT_DATE_PATTERN = rf"(?U)\A\s*+(?:{_YEAR_FIRST}|{_DAY_FIRST}){_TIME}\s*+\z"
# Year, month and day from whichever format matched, followed by the time.
_ISO_REPLACEMENT = "$1$6-$2$5-$3$4$7"
# Without this check, Spark's cast would parse a bare number, such as a spreadsheet serial date, as a year.
_STRICT_DATE_PATTERN = r"\A\s*(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\s*\z"


def parse_timestamp_lenient(raw: Column) -> Column:
    """Parse yyyy-MM-dd or day-first d/M/yyyy, with an optional HH:mm:ss. Other input returns null and never raises."""
    iso = F.when(raw.rlike(rf"\A{_YEAR_FIRST}{_TIME}\z"), raw)
    return iso.when(
        raw.rlike(_LENIENT_DATE_PATTERN),
        F.regexp_replace(raw, _LENIENT_DATE_PATTERN, _ISO_REPLACEMENT),
    ).try_cast("timestamp_ntz")


def cast_strict(raw: Column, data_type: str, label: str) -> Column:
    """Cast to `data_type`, preserving nulls. An invalid value fails the job with an error that includes `label`."""
    message = F.concat(
        F.lit(f"Cannot read {label} as {data_type}: "), raw.cast("string")
    )
    parsed = raw.try_cast(data_type)
    if data_type.startswith(("date", "timestamp")):
        parsed = F.when(raw.cast("string").rlike(_STRICT_DATE_PATTERN), parsed)
    return F.when(raw.isNotNull(), F.coalesce(parsed, F.raise_error(message)))


def parse_timestamp_strict(raw: Column, label: str) -> Column:
    """Parse yyyy-M-d with an optional time, failing on invalid values. Use for sources that are expected to be clean."""
    return cast_strict(raw, "timestamp_ntz", label)


def month_period(moment: Column) -> Column:
    """Return the calendar month as yyyy-MM. Avoids `date_format`, which converts through the session time zone."""
    return F.substring_index(moment.cast("date").cast("string"), "-", 2)


def month_number(moment: Column) -> Column:
    """Return the number of months since year 0, so subtracting two values gives their difference in calendar months."""
    return F.year(moment) * 12 + F.month(moment) - 1


def format_year_month(month_index: Column) -> Column:
    """Format a `month_number` value as yyyy-MM."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)
