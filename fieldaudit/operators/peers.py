"""Compare each member of a group, such as an interviewer on a question, with its peers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.operators import groups, staging
from fieldaudit.operators.thresholds import to_decimal_fraction

DIGITS = range(1, 10)


def choice_counts(
    df: DataFrame, choices: Column, by: Sequence[str], member: str
) -> DataFrame:
    """Per member and ``choice``, count occurrences (``n_elements``) and arrays starting with it (``n_items``)."""
    elements = df.select(
        *by, member, F.posexplode_outer(choices).alias("_place", "choice")
    )
    return elements.groupBy(*by, member, "choice").agg(
        F.count("choice").alias("n_elements"),
        F.count_if(F.coalesce("_place", F.lit(0)) == 0).alias("n_items"),
    )


def choice_entropy(
    counts: DataFrame, by: Sequence[str], member: str, min_per_value: int
) -> DataFrame:
    """Compute the entropy of each member's :func:`choice_counts` over its group's distinct values.

    Returns one row per member, with its ``n_items`` and ``n_elements`` and the group's ``group_items``
    and ``n_values``. ``entropy`` is the Shannon entropy in nats divided by log2 of ``n_values``, or null
    if there are fewer than ``min_per_value`` elements per value.
    """
    # Count each value for only one member, so the counts sum to the group's distinct count.
    with_first_member = groups.with_aggregates(
        counts, groups.extend_group_keys(by, "choice"), _first=F.min(member)
    )
    is_first_member = F.col("choice").isNotNull() & (F.col(member) == F.col("_first"))
    member_stats = (
        groups.with_aggregates(
            with_first_member,
            by,
            group_items=F.sum("n_items"),
            n_values=F.count_if(is_first_member),
        )
        .groupBy(*by, member, "group_items", "n_values")
        .agg(
            F.sum("n_items").alias("n_items"),
            F.sum("n_elements").alias("n_elements"),
            F.count("choice").alias("_used"),
            F.sum(F.col("n_elements") * F.log("n_elements")).alias("_mass"),
        )
    )
    n, k = F.col("n_elements"), F.col("n_values")
    scaled_entropy = F.when(F.col("_used") == 1, 0.0).otherwise(
        (F.log(n) - F.col("_mass") / n) / F.log2(k)
    )
    entropy = F.when((k > 0) & (n >= k * min_per_value), scaled_entropy)
    return member_stats.withColumn("entropy", entropy).drop("_used", "_mass")


def digit_counts(df: DataFrame, digit: Column, by: Sequence[str]) -> DataFrame:
    """Return each group's row count (``n_items``), ``digit_counts`` for 1 to 9 and their sum (``n_digits``)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(digit.between(DIGITS[0], DIGITS[-1])).alias("n_digits"),
        F.array(*(F.count_if(digit == d) for d in DIGITS)).alias("digit_counts"),
    )


def digit_shares(
    df: DataFrame, digit: str, by: Sequence[str], min_digits: int = 50
) -> DataFrame:
    """Return nine rows per group: each ``digit``, its ``n_items`` and its share (null below ``min_digits`` in total)."""
    counts = digit_counts(df, F.col(digit), by).select(
        *by, "n_digits", F.posexplode("digit_counts").alias("_place", "n_items")
    )
    share = F.when(F.col("n_digits") >= min_digits, F.try_divide("n_items", "n_digits"))
    return counts.select(
        *by,
        (F.col("_place") + DIGITS[0]).alias("digit"),
        "n_items",
        share.alias("digit_share"),
    )


def digit_distances(
    counts: DataFrame, by: Sequence[str], min_digits: int = 50
) -> DataFrame:
    """Add the ``js_distance`` between each member's :func:`digit_counts` and its peers' pooled counts.

    Peer counts are the group totals minus the member's own, which avoids a self-join. The
    Jensen-Shannon distance is null unless both sides have at least ``min_digits`` digits.
    """
    totals = {
        f"_all_{digit}": F.sum(F.col("digit_counts")[i])
        for i, digit in enumerate(DIGITS)
    }
    pooled = groups.with_aggregates(counts, by, _all_digits=F.sum("n_digits"), **totals)
    member_total = F.col("n_digits")
    peer_total = F.col("_all_digits") - member_total

    def divergence_term(member_count: Column, group_count: Column) -> Column:
        p = member_count / member_total
        q = (group_count - member_count) / peer_total
        kl_p, kl_q = (
            F.when(s > 0, s * F.log(2 * s / (p + q))).otherwise(0.0) for s in (p, q)
        )
        return (kl_p + kl_q) / 2

    terms = F.zip_with("digit_counts", F.array(*totals), divergence_term)
    distance = F.sqrt(
        F.greatest(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x), F.lit(0.0))
    )
    has_enough_digits = F.least(member_total, peer_total) >= max(min_digits, 1)
    return pooled.withColumn("js_distance", F.when(has_enough_digits, distance)).drop(
        "_all_digits", *totals
    )


def unflag_by_consensus(
    df: DataFrame, value: str, flag: str, by: Sequence[str], member: str, share: float
) -> DataFrame:
    """Add ``is_flagged``: the input flag, cleared for values that are normal for the group.

    A value is cleared if any row with that value is unflagged, or if at least ``share`` of the group's
    members report it.
    """
    reports = staging.checkpoint(
        df.groupBy(*by, value, member).agg(F.bool_and(flag).alias(flag))
    )
    member_counts = reports.groupBy(*by).agg(F.count_distinct(member).alias("_members"))
    value_stats = reports.groupBy(*by, value).agg(
        F.bool_and(flag).alias(flag), F.count(F.lit(1)).alias("_reporters")
    )
    flagged_values = (
        staging.attach(value_stats.where(flag), member_counts, by)
        .where(F.col("_reporters") < F.col("_members") * to_decimal_fraction(share))
        .select(*by, value, F.lit(True).alias("is_flagged"))
    )
    return staging.attach(df, flagged_values, [value, *by]).fillna(False, "is_flagged")
