"""Key columns for each table grain.

Every key includes ``survey_name``, because surveys are processed independently. Keys that include the
interview id put it first: Spark sorts on a prefix of the first column, and these ids differ in their leading bytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SURVEY = ["survey_name"]
VERSION = ["survey_name", "survey_version"]
QUESTION = ["survey_name", "variable_name"]
INTERVIEWER = ["survey_name", "responsible"]

INTERVIEW = ["interview__id", "survey_name"]
EVENT = [*INTERVIEW, "event_order"]
# An item is one question on one roster row of one interview.
ITEM = [*INTERVIEW, "variable_name", "roster_level"]
# A unit is an (interview, interviewer) pair.
UNIT = [*INTERVIEW, "responsible"]

HASHED_ITEM = ["item_hash", *ITEM]


def with_item_hash(df: DataFrame) -> DataFrame:
    """Add ``item_hash``, the leading column of :data:`HASHED_ITEM`, which sorts about twice as fast as ``ITEM``.

    With ``ITEM``, all rows of an interview share a sort prefix, so Spark falls back to string comparisons.
    The hash's high bits cluster rows by interview, and its low bits distinguish the items.
    """
    hash_expr = "shiftleft(xxhash64(interview__id), 24) | (xxhash64(variable_name, roster_level) >>> 40)"
    return df.withColumn("item_hash", F.expr(hash_expr))
