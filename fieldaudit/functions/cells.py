"""Parse the string cells of an export. Values that don't strictly match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that exports use for a question that was enabled but left unanswered.
UNANSWERED_NUMBER = "-999999999"
UNANSWERED_TEXT = "##N/A##"

# More than 308 digits before the decimal point could overflow a double to infinity.
_NUMERAL = r"-?0*[0-9]{1,308}(\.[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"
_WHOLE_SECOND = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?Z?)?"


def is_sentinel(cell: Column) -> Column:
    """Return whether the cell is an "enabled but unanswered" sentinel."""
    return cell.isin(UNANSWERED_NUMBER, UNANSWERED_TEXT)


def has_content(cell: Column) -> Column:
    """Return whether the cell is neither null, empty nor a sentinel."""
    return cell.isNotNull() & ~cell.isin("", UNANSWERED_NUMBER, UNANSWERED_TEXT)


def plain_number(cell: Column) -> Column:
    """Parse digits with an optional minus sign and decimal point as a double. Rejects ``12,5`` and ``NaN``."""
    # Adding zero normalises -0.0 to 0.0.
    return _cast_if_matches(cell, _NUMERAL, "double") + 0.0


def parse_integer(cell: Column, data_type: str = "int") -> Column:
    """Parse an integer, returning null if it overflows ``data_type``."""
    return _cast_if_matches(cell, _INTEGER, data_type)


def parse_timestamp_seconds(cell: Column) -> Column:
    """The time written exactly like ``2024-03-01T08:00:00``."""
    return _cast_if_matches(cell, _WHOLE_SECOND, "timestamp_ntz")


def iso_time(cell: Column) -> Column:
    """Parse an ISO timestamp, preserving fractional seconds."""
    return _cast_if_matches(cell, _ISO_TIME, "timestamp_ntz")


def _cast_if_matches(cell: Column, pattern: str, data_type: str) -> Column:
    return F.when(cell.rlike(rf"\A{pattern}\z"), cell.try_cast(data_type))
