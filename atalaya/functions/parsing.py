"""Strict parsers for numbers, dates and CSV records in string columns. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    try_to_timestamp,
    when,
)

from atalaya.functions.columns import as_column

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RFC822_DATE_PATTERN = (
    r"\A\s*(?:[A-Za-z]{3}\s*,\s*)?(\d\d?)\s+([A-Za-z]{3})\s+(\d{4}|\d\d)(?:\s|\z)"
)
_DURATION_PATTERN = r"\APT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?\z"


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of a full match, or an empty string, which `try_cast` converts to null."""
    return regexp_extract(text, rf"\A{pattern}\z", 1)


def integer(text: Column | str, sql_type: str = "bigint") -> Column:
    """Parse an integer with an optional minus sign, returning null if it overflows `sql_type`."""
    return _extract_full_match(text, r"(-?\d+)").try_cast(sql_type)


def plain_decimal(text: Column | str, sql_type: str = "double") -> Column:
    """Parse a number with an optional sign and decimal comma or point, ignoring surrounding whitespace."""
    number = _extract_full_match(text, r"\s*([+-]?\d+(?:[.,]\d+)?)\s*")
    return translate(number, ",", ".").try_cast(sql_type)


def plain_date(text: Column | str) -> Column:
    """Parse a date formatted exactly like 2025-11-14."""
    return _extract_full_match(text, f"({_DATE_PATTERN})").try_cast("date")


def parse_iso_date(text: Column | str) -> Column:
    """Parse the date part of an ISO 8601 date or timestamp, without time zone conversion."""
    return _extract_full_match(text, rf"(?s)\s*({_DATE_PATTERN})(?:\D.*)?").try_cast(
        "date"
    )


def feed_date(text: Column | str) -> Column:
    """Parse the date part of an RFC 822 or ISO 8601 timestamp, without time zone conversion."""
    day, month, year = (
        regexp_extract(text, _RFC822_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    full_year = lpad(year, 4, when(year < "50", "20").otherwise("19"))
    rfc822_timestamp = try_to_timestamp(
        concat_ws(" ", day, month, full_year), lit("d MMM yyyy")
    )
    return coalesce(parse_iso_date(text), rfc822_timestamp.cast("date"))


def parse_export_timestamp(text: Column | str) -> Column:
    """A time written exactly as 2025-11-14T20:39:39.214."""
    return _extract_full_match(
        text, rf"({_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{3}})"
    ).try_cast("timestamp")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a timestamp formatted exactly like 2025-09-26T10:12:34Z."""
    return _extract_full_match(text, f"({_DATE_PATTERN}T{_TIME_PATTERN}Z)").try_cast(
        "timestamp"
    )


def parse_time_on_date(text: Column | str, date_col: Column | str) -> Column:
    """Parse `hour:minute` or `hour` (0:00 to 23:59) as a timestamp on `date_col`, ignoring surrounding whitespace."""
    time_of_day = nullif(
        _extract_full_match(text, r"\s*((?:[01]?\d|2[0-3])(?::[0-5]?\d)?)\s*"), lit("")
    )
    return concat(
        as_column(date_col).cast("string"), lit(" "), time_of_day, lit(":00")
    ).try_cast("timestamp")


def duration_seconds(text: Column | str) -> Column:
    """Convert a duration such as PT1H2M3S to seconds. Other input, including durations with days, yields 0."""
    hours, minutes, seconds = (
        concat(lit("0"), regexp_extract(text, _DURATION_PATTERN, group)).try_cast(
            "decimal(20)"
        )
        for group in (1, 2, 3)
    )
    return coalesce((hours * 3600 + minutes * 60 + seconds).try_cast("bigint"), lit(0))


def csv_fields(record: Column) -> Column:
    """The unquoted fields of a one-line CSV record, or null if its quotes do not close.

    Spark's own CSV parser repairs stray quotes and pads short records, which would hide bad lines.
    """
    terminated_record = concat(record, lit(","))
    fields = regexp_extract_all(terminated_record, lit(rf"\G({_CSV_FIELD_PATTERN}),"))

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    return when(~record.contains('"'), split(record, ",")).when(
        terminated_record.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+\z"),
        transform(fields, unquote),
    )
