"""Classify web captures with a point-in-time lookup against blocklists and allowlists.

A list is a changelog of dated entries. An entry blocks, allows or removes a pattern, and is valid until that
list's next entry for the pattern. A pattern is a host, which also matches its subdomains, with an optional
path, which matches everything below it. Scheme, user, port, query, fragment and host case are ignored.

Each capture is expanded into the few candidate patterns that would match it. Listed candidates go through
an as-of join, which avoids joining a host's captures to its entire history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.sorting import asof_join
from fieldaudit.operators import ordered, staging

# Entry actions, in ascending order of priority.
REMOVE, ALLOW, BLOCK = ACTIONS = ("remove", "allow", "block")

_HOST_AND_PATH = r"(?i)\A(?:[a-z][a-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
_RULE_KEY = ["pattern", "list_name"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert rows of ``list_name``, ``pattern``, ``action`` and ``dated_at`` to validity intervals.

    Returns ``list_name``, the normalised ``pattern``, ``action``, ``valid_from`` and the exclusive
    ``valid_to``, which is null for current entries. Timestamp ties go to the highest-priority action, and
    duplicates count once. Entries without a host, a date or a known action are ignored. A null list name
    is treated as an empty string.
    """
    host, segments = _parse_url(F.col("pattern"))
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    changes = (
        entries.select(
            F.when(host != "", _build_pattern(host, segments)).alias("pattern"),
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            F.col("dated_at").alias("valid_from"),
            F.nullif(priority, F.lit(0)).cast("int").alias("strength"),
        )
        .dropna()
        .groupBy(*_RULE_KEY, "valid_from")
        .agg(F.element_at(F.lit(list(ACTIONS)), F.max("strength")).alias("action"))
    )
    changes = ordered.slice_large_groups(
        staging.checkpoint(changes), _RULE_KEY, ["valid_from"]
    )
    intervals = ordered.with_previous(
        changes, _RULE_KEY, "valid_from", {"valid_to": F.col("valid_from")}, True
    )
    return intervals.where(F.col("action") != REMOVE).select(
        "list_name", "pattern", "action", "valid_from", "valid_to"
    )


def classify_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Classify each row of ``page_id``, ``url`` and ``fetched_at`` by the entries active at fetch time.

    Adds ``blocked``, ``n_active`` (the number of active matching entries) and the winning interval's columns.
    Precedence goes to the longest host, then the deepest path, then block over allow, then the last list by
    name. A capture without a host or a timestamp matches nothing and is not blocked. URLs may be of any
    length. Duplicate rows and null ids are preserved, and either input may be empty.
    """
    n_labels = F.regexp_count(F.substring_index("pattern", "/", 1), F.lit(r"\.")) + 1
    depth = F.regexp_count("pattern", F.lit("/"))
    intervals, maxima = staging.checkpoint_with_metrics(
        intervals, labels=F.max(n_labels), depth=F.max(depth)
    )
    captures = captures.select("page_id", "url", "fetched_at")

    candidates = _expand_candidate_patterns(
        captures.drop("page_id").dropna(), maxima["labels"] or 1, maxima["depth"] or 0
    )
    matched = candidates.join(
        staging.prepare_lookup(intervals.select(*_RULE_KEY).distinct()), "pattern"
    )
    join_key = F.struct(*_RULE_KEY).alias("key")
    latest = asof_join(
        matched.select(join_key, F.col("fetched_at").alias("time"), "url").distinct(),
        intervals.select(
            join_key, F.col("valid_from").alias("time"), F.struct("*").alias("fact")
        ),
        same_time=True,
    ).select("url", F.col("time").alias("fetched_at"), "fact.*")

    is_expired = F.coalesce(F.col("valid_to") <= F.col("fetched_at"), F.lit(False))
    precedence = F.struct(n_labels, depth, F.col("action") == BLOCK, *intervals.columns)
    decisions = (
        latest.where(F.col("action").isNotNull() & ~is_expired)
        .groupBy("url", "fetched_at")
        .agg(F.count("action").alias("n_active"), F.max(precedence).alias("entry"))
    )
    return staging.attach(captures, decisions, ["url", "fetched_at"]).select(
        *captures.columns,
        F.col("entry.action").eqNullSafe(BLOCK).alias("blocked"),
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
        *(f"entry.{name}" for name in intervals.columns),
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Return the host and path segments, resolved as a browser would."""
    url = F.translate(F.trim(url), "\\", "/")
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    segments = F.filter(F.split(decoded, "/"), lambda segment: ~segment.isin("", "."))

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.array(segment))
        )

    resolved = F.when(
        decoded.contains(".."),
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment),
    )
    return F.btrim(F.lower(host), F.lit("*.")), resolved.otherwise(segments)


def _build_pattern(host: Column, segments: Column) -> Column:
    return F.concat_ws("/", host, segments)


def _expand_candidate_patterns(
    captures: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    """Explode each URL into all host suffix and path prefix combinations, up to the longest listed ones."""
    host, segments = _parse_url(F.col("url"))
    host_suffix = F.array_join(F.slice("labels", -F.col("n_labels"), "n_labels"), ".")
    return (
        captures.withColumns({"labels": F.split(host, r"\."), "segments": segments})
        .withColumn(
            "n_labels",
            F.explode(
                F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
            ),
        )
        .withColumn(
            "depth",
            F.explode(
                F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_depth)))
            ),
        )
        .select(
            *captures.columns,
            _build_pattern(host_suffix, F.slice("segments", 1, "depth")).alias(
                "pattern"
            ),
        )
    )
