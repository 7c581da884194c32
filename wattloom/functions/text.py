"""Strict parsers for raw text feeds. Values that do not fully match a timestamp, date or number format become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

from wattloom.functions.numeric import finite_or_default

# Accepted formats. Spark's casts alone would also accept '2024', 'NaN', '1d' or a timestamp with a time zone.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches one CSV field: either quoted, with inner quotes escaped by doubling, or unquoted up to the next comma.
_CSV_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, with a space or ``T`` separator, as a ``TIMESTAMP_NTZ``."""
    return when(_full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a date."""
    return when(_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite number, with optional sign, decimal point and exponent, as a double."""
    return when(
        _full_match(text, _NUMBER_PATTERN), finite_or_default(text.try_cast("double"))
    )


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def split_csv_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping any leading byte-order mark."""
    return array_remove(
        split(regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", ""), r"\r?\n"), ""
    )


def has_csv_field(line: Column, index: int) -> Column:
    """Return whether a CSV line has a field at the zero-based ``index``."""
    return line.rlike(r"\A" + f"{_CSV_FIELD_PATTERN}," * index)


def extract_csv_field(line: Column, index: int) -> Column:
    """Return the field at ``index`` without its enclosing quotes, or an empty string if the field is missing."""
    field = regexp_extract(
        line, r"\A" + f"{_CSV_FIELD_PATTERN}," * index + f"({_CSV_FIELD_PATTERN})", 1
    )
    return regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def html_escape(text: Column) -> Column:
    """Escape a string so that it can be safely embedded in HTML on a single line."""
    for character in "&<>\"'\t\r\n\\":
        text = replace(text, lit(character), lit(f"&#{ord(character)};"))
    return text
