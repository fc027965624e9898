"""Reconstruct conversation threads from quoted text, using only built-in Spark functions.

A line's quote level is its number of leading ``>`` markers. Passages are normalised to letters and digits
and then hashed, so rewrapped quotes still match. An as-of join attributes each quoted passage to the latest
earlier message that wrote it, which scales linearly regardless of how many messages share a passage.

Most replies quote a message in full and are linked by a single hash on each side. The remaining quotes are
matched per quote level and sentence. Pointer doubling then resolves each reply to its root message, so a
conversation never has to be collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm import graphs
from fieldaudit.llm.sorting import asof_join, with_running_total
from fieldaudit.llm.words import sanitise_text
from fieldaudit.operators import staging

# The attribution line that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION = r"(?md)^(?=.*+\s*+>)(?=.*:[ \t]*+$).*\b(?:wrote|writes|schrieb|a écrit|escribió)(?!\p{L}).*+\n"
_QUOTE_MARKS = r"\A[ \t>]*"
_QUOTED_LINE = r"(?md)^[ \t]*+>.*+\n?"
_QUOTED_TEXT = r"(?md)^[ \t]*+>.*+"
_OUTSIDE_FIRST_LEVEL = r"(?md)^(?![ \t]*+>[ \t]*+(?!>)).*+"
_SENTENCE_BREAK = r"(?<=[.!?])\s|\n\n"
# Shorter sentences are too common to identify a single message.
_MIN_SENTENCE_LENGTH = 16


def link_conversations(messages: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Thread rows of ``message_id``, ``sent_at``, ``role`` and ``text`` into conversation turns.

    A message's parent is the earlier message whose full text matches its first quote level. Otherwise, it
    is the message that wrote the largest share of the shallowest attributable level, provided that share is
    at least ``min_share``. Ties go to the latest message. Deeper levels can thus bridge missing messages.

    Returns ``conversation_id`` (the root message's id), ``position`` (1-based and ordered by depth, time and
    id, so a reply follows its parent), ``message_id``, ``parent_id``, ``quote_level``, ``depth``, ``role``
    and ``text`` with quotes and attribution lines removed.

    A message without an attributable quote starts a new conversation, as do null and empty messages. Texts
    may be of any length. Timestamp ties are broken by id, and nulls sort first. Rows with the same id and
    timestamp are deduplicated, keeping the maximum text. Empty input returns an empty result.
    """
    body = F.regexp_replace(
        F.regexp_replace(sanitise_text("text"), r"\r\n?", "\n"), _ATTRIBUTION, ""
    )
    messages = messages.select(
        F.struct("sent_at", "message_id").alias("node"), "role", body.alias("body")
    )
    parents = _find_parents(messages, min_share)
    nodes = staging.join_large(
        messages.select("node").distinct(), graphs.find_roots(parents), ["node"], "left"
    )
    nodes = nodes.select(
        "node",
        F.coalesce("root", "node").alias("root"),
        F.zeroifnull("depth").alias("depth"),
    )
    positions = with_running_total(nodes, ["root"], ["depth", "node"], F.lit(1))

    unquoted_text = F.btrim(
        F.regexp_replace("body", _QUOTED_LINE, ""), F.lit(" \t\n")
    ).alias("text")
    turns = (
        messages.select("node", "role", unquoted_text)
        .groupBy("node")
        .agg(F.max(F.struct("text", "role")).alias("turn"))
    )
    turns = staging.join_large(
        staging.join_large(turns, positions, ["node"]), parents, ["node"], "left"
    )
    return turns.select(
        F.col("root.message_id").alias("conversation_id"),
        F.col("running").alias("position"),
        "node.message_id",
        F.col("parent.message_id").alias("parent_id"),
        "quote_level",
        "depth",
        "turn.role",
        "turn.text",
    )


def _normalise_text(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", "")


def _find_parents(messages: DataFrame, min_share: float) -> DataFrame:
    """Return the ``parent`` and matching ``quote_level`` for each ``node`` that has a parent."""

    def hash_body(exclude_pattern: str) -> Column:
        return F.nullif(
            F.xxhash64(_normalise_text(F.regexp_replace("body", exclude_pattern, ""))),
            F.xxhash64(F.lit("")),
        )

    hash_cols = staging.alias_columns(
        own=hash_body(_QUOTED_TEXT), quoted=hash_body(_OUTSIDE_FIRST_LEVEL)
    )
    has_quote = F.col("body").rlike(_QUOTED_TEXT).alias("has_quote")
    hashes = staging.stage_table(
        messages.select("node", has_quote, *hash_cols), "outlines"
    )
    quoted, unquoted = (
        hashes.selectExpr("node", f"{name} AS key").dropna(subset="key")
        for name in ("quoted", "own")
    )
    full_matches = (
        _attribute_quotes(quoted, unquoted)
        .groupBy("node")
        .agg(F.max("author").alias("parent"))
    )
    full_matches = staging.stage_table(
        full_matches.withColumn("quote_level", F.lit(1)), "replies"
    )

    unmatched, metrics = staging.checkpoint_with_metrics(
        staging.join_large(
            hashes.where("has_quote").select("node"),
            full_matches,
            ["node"],
            "left_anti",
        )
    )
    if not metrics["rows"]:
        return full_matches
    quotes = _extract_passages(
        _split_quote_levels(
            messages.join(staging.prepare_lookup(unmatched), "node", "left_semi")
        )
    )
    quotes = staging.stage_table(quotes, "quotes")
    sources = _extract_passages(
        messages.select(
            "node", F.regexp_replace("body", _QUOTED_TEXT, "").alias("content")
        )
    )
    sources = sources.join(
        staging.prepare_lookup(quotes.select("key").distinct()), "key", "left_semi"
    )
    return full_matches.unionByName(
        staging.checkpoint(
            _select_parents_by_share(_attribute_quotes(quotes, sources), min_share)
        )
    )


def _split_quote_levels(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per quote ``level``, with that level's ``content``."""

    def parse_line(line: Column) -> Column:
        level = F.length(
            F.translate(F.regexp_extract(line, _QUOTE_MARKS, 0), " \t", "")
        )
        return F.struct(
            level.alias("level"), F.ltrim(line, F.lit(" \t>")).alias("content")
        )

    # Lines from other levels are blanked, so they act as sentence breaks.
    level_lines = F.transform(
        "lines", lambda line: F.when(line["level"] == F.col("level"), line["content"])
    )
    return (
        messages.select(
            "node", F.transform(F.split("body", "\n"), parse_line).alias("lines")
        )
        .withColumn(
            "level", F.explode(F.array_remove(F.array_distinct("lines.level"), 0))
        )
        .select("node", "level", F.array_join(level_lines, "\n", "").alias("content"))
    )


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Explode ``content`` into passages: its sufficiently long sentences and its full text.

    The column is replaced by each passage's hash (``key``) and fraction of the full length (``share``).
    """

    def hash_passage(passage: Column) -> Column:
        share = F.octet_length(passage) / F.octet_length("whole")
        return F.struct(
            F.xxhash64(passage).alias("key"), share.cast("float").alias("share")
        )

    long_sentences = F.filter(
        "sentences", lambda sentence: F.octet_length(sentence) >= _MIN_SENTENCE_LENGTH
    )
    passages = F.array_remove(F.array_union(long_sentences, F.array("whole")), "")
    return (
        texts.withColumn(
            "sentences",
            F.transform(F.split("content", _SENTENCE_BREAK), _normalise_text),
        )
        .withColumn("whole", F.array_join("sentences", ""))
        .select(
            *texts.drop("content").columns,
            F.inline(F.transform(passages, hash_passage)),
        )
    )


def _attribute_quotes(quotes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each quoted passage's latest earlier source message as ``author``, dropping unmatched quotes."""
    facts = sources.selectExpr("key", "node AS time", "node AS fact")
    joined = asof_join(quotes.withColumnRenamed("node", "time"), facts, same_time=False)
    return joined.dropna(subset="fact").withColumnsRenamed(
        {"time": "node", "fact": "author"}
    )


def _select_parents_by_share(
    attributed_quotes: DataFrame, min_share: float
) -> DataFrame:
    candidates = attributed_quotes.groupBy("node", "level", "author").agg(
        F.sum("share").alias("share")
    )
    best_match = F.max(F.struct((-F.col("level")).alias("nearness"), "share", "author"))
    return (
        candidates.where(F.col("share") >= min_share)
        .groupBy("node")
        .agg(
            best_match["author"].alias("parent"),
            (-best_match["nearness"]).alias("quote_level"),
        )
    )
