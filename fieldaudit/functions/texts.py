"""Escape strings for lossless concatenation and splitting, including nulls and values containing the separator."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\x1f"
# A lone escape character encodes null.
_ESCAPE = "\x1b"
_REPLACEMENTS = [(_ESCAPE, f"{_ESCAPE}e"), (SEPARATOR, f"{_ESCAPE}s")]


def escaped(text: Column) -> Column:
    """Escape a string so the result is never null and never contains :data:`SEPARATOR`."""
    for char, escape_sequence in _REPLACEMENTS:
        text = F.replace(text, F.lit(char), F.lit(escape_sequence))
    return F.coalesce(text, F.lit(_ESCAPE))


def unescaped(text: Column) -> Column:
    """Restore the original value of a string encoded by :func:`escaped`."""
    is_non_null = text != _ESCAPE
    for char, escape_sequence in reversed(_REPLACEMENTS):
        text = F.replace(text, F.lit(escape_sequence), F.lit(char))
    return F.when(is_non_null, text)
