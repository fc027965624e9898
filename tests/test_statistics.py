"""Test grouped statistical operators against NumPy on edge-case groups, using the small and large code paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldaudit.operators import (
    ecod,
    fences,
    groups,
    ordered,
    peers,
    profiles,
    scaling,
    separation,
)
from fieldaudit.operators.histogram import group_quantiles
from fieldaudit.operators.thresholds import flag_scores
from tests import brute_force
from tests.support import to_pandas, to_spark

RNG = np.random.default_rng(7)
VALUES_BY_GROUP = {
    "one to hundred": np.arange(1.0, 101),
    "mostly zero": np.array([0.0] * 95 + [1.0] * 5),
    "nearly constant": np.array([3.0] * 198 + [9.0] * 3),
    "constant": np.full(30, 0.1),
    "single": np.array([-4.0]),
    "pair": np.array([0.0, 2.0]),
    "skewed": np.append(RNG.lognormal(5, 1.5, 300).round(1), [1e9, np.nan]),
    "signed": np.append(RNG.normal(50, 5, 120), [-80.0, 33.0, *[400.0] * 30]),
}


@pytest.fixture(scope="module")
def values(spark):
    pdf = pd.concat(
        pd.DataFrame({"g": name, "v": v, "id": RNG.permutation(len(v))})
        for name, v in VALUES_BY_GROUP.items()
    )
    return to_spark(spark, pdf)


def iter_groups(df):
    """Return each group's rows with a non-null value, sorted by id, asserting that row counts are unchanged."""
    pdf = to_pandas(df)
    assert pdf.groupby("g").size().to_dict() == {
        name: len(v) for name, v in VALUES_BY_GROUP.items()
    }
    return [group.sort_values("id") for _, group in pdf.dropna(subset="v").groupby("g")]


def apply(operator, df, *args):
    checkpointed_df, grouping = groups.checkpoint_and_size_groups(df, ["g"])
    return iter_groups(operator(checkpointed_df, "v", grouping, *args))


def iqr_bounds(values):
    q1, q3 = np.quantile(values, [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def test_quantiles_are_interpolated(values, any_size):
    df, grouping = groups.checkpoint_and_size_groups(values, ["g"])
    for row in group_quantiles(
        df, "v", grouping, low=0.0, median=0.5, high=0.95
    ).collect():
        assert row[1:] == pytest.approx(
            np.nanquantile(VALUES_BY_GROUP[row.g], [0, 0.5, 0.95]), rel=1e-12
        )


def test_rank_supports_mixed_sort_directions(values, any_size):
    ranked_df = ordered.with_rank(values, ["g"], [F.desc("v"), "id"], "place", "rows")
    for group in iter_groups(ranked_df):
        sorted_group = group.sort_values(["v", "id"], ascending=[False, True])
        assert sorted_group.place.tolist() == list(range(1, len(group) + 1))
        assert (group.rows == len(VALUES_BY_GROUP[group.g.iloc[0]])).all()


def test_ecod_flags_both_tails(values, any_size):
    outliers_by_group = {}
    for group in apply(ecod.ecod_outliers, values):
        scores = brute_force.ecod_scores(group.v.to_numpy())
        is_outlier = scores > brute_force.threshold(scores, 0.1)
        assert group.ecod_score.to_numpy() == pytest.approx(scores)
        assert (group.is_outlier == is_outlier).all()
        assert (group.is_lower == (group.v < group.v[~is_outlier].min())).all()
        assert (group.is_upper == (group.v > group.v[~is_outlier].max())).all()
        outliers_by_group[group.g.iloc[0]] = set(group.v[is_outlier])
    assert outliers_by_group["one to hundred"] == {*range(1, 6), *range(96, 101)}
    assert outliers_by_group["mostly zero"] == {1}
    assert not outliers_by_group["constant"]


def test_auto_threshold_is_max_rolling_median(values, any_size):
    for group in apply(flag_scores, values, "auto", ["id"]):
        threshold = brute_force.max_rolling_median(group.v.to_numpy())
        assert (group.threshold == threshold).all()
        assert (group.is_outlier == (group.v > threshold)).all()


def test_contamination_threshold_is_an_exact_order_statistic(values, any_size):
    for group in apply(flag_scores, values, 0.11):
        assert (group.threshold == brute_force.threshold(group.v, 0.11)).all()


def test_second_iqr_fence_is_computed_from_inliers(values, any_size):
    for group in apply(fences.two_pass_iqr_outliers, values):
        lower, upper = iqr_bounds(group.v)
        second_lower, _ = iqr_bounds(group.v[group.v.between(lower, upper)])
        assert group.second_lower_fence.to_numpy() == pytest.approx(second_lower)
        assert (
            group.is_two_pass_outlier
            == ~group.v.between(max(lower, second_lower), upper)
        ).all()


def test_zscore_does_not_flag_constant_or_single_row_groups(values, any_size):
    for group in apply(fences.zscore_outliers, values):
        exceeds_threshold = (group.v - group.v.mean()).abs() > 2.5 * group.v.std()
        assert (
            (group.is_lower | group.is_upper)
            == (exceeds_threshold & (group.v.nunique() > 1))
        ).all()


def test_flags_rare_and_extreme_orders_of_magnitude(values, any_size):
    for group in apply(fences.magnitude_outliers, values):
        min_value = group.v.min()
        magnitudes = np.floor(
            np.log10(group.v + abs(min_value) + 1 if min_value <= 0 else group.v)
        )
        modal_magnitude = max(magnitudes.mode().min(), 1)
        assert (group.usual_magnitude == modal_magnitude).all()
        assert (group.is_far == ((magnitudes - modal_magnitude).abs() > 3)).all()
        assert (
            group.is_rare
            == (magnitudes.map(magnitudes.value_counts()) * 50 <= len(group))
        ).all()


def test_durations_are_capped_at_largest_inlier(values, any_size):
    for group in apply(fences.cap_durations, values.withColumn("v", F.abs("v"))):
        magnitudes = np.floor(np.log10(group.v + 1))
        _, upper_fence = iqr_bounds(
            group.v[magnitudes <= max(1, magnitudes.quantile(0.9))]
        )
        assert (
            group.capped_duration
            == group.v.clip(upper=group.v[group.v <= upper_fence].max())
        ).all()


def test_scaled_values_are_zero_for_constant_groups(values, any_size):
    for group in apply(scaling.with_scales, values):
        stddev = group.v.std(ddof=0) if group.v.nunique() > 1 else np.inf
        assert group.standardized.to_numpy() == pytest.approx(
            (group.v - group.v.mean()) / stddev
        )
        assert group.rescaled.to_numpy() == pytest.approx(brute_force.rescaled(group.v))
        assert group.l1_share.abs().sum() == pytest.approx(1)
        assert (group.log_value.isna() == (group.v <= 0)).all()


def test_winsorization_reduces_limit_to_preserve_variation(values, any_size):
    results = {
        group.g.iloc[0]: group for group in apply(scaling.winsorize_adaptive, values)
    }
    limits = {name: group.limit_percent.iloc[0] for name, group in results.items()}
    assert limits == dict.fromkeys(VALUES_BY_GROUP, 5) | {
        "mostly zero": 4,
        "nearly constant": 1,
        "constant": 0,
        "single": 0,
    }
    uniform_group = results["one to hundred"]
    assert (uniform_group.winsorized == uniform_group.v.clip(6, 95)).all()


def test_box_cox_fits_maximum_likelihood_lambda(values):
    for group in apply(scaling.box_cox, values):
        if group.v.nunique() == 1:
            assert (
                group.fitted_lambda.isna().all()
                and (group.transformed == group.v).all()
            )
            continue
        shifted, fitted_lambda = group.shifted.to_numpy(), group.fitted_lambda.iloc[0]
        max_loglik = max(
            brute_force.box_cox_log_likelihood(shifted, lmbda)
            for lmbda in np.arange(-2000, 2001) / 400
        )
        assert (
            brute_force.box_cox_log_likelihood(shifted, fitted_lambda)
            > max_loglik - 1e-5
        )
        transformed = (
            (shifted**fitted_lambda - 1) / fitted_lambda
            if fitted_lambda
            else np.log(shifted)
        )
        assert group.transformed.to_numpy() == pytest.approx(
            (transformed - transformed.mean()) / transformed.std()
        )


def test_sketches_stay_within_error_bounds(spark, values):
    large_group = pd.DataFrame(
        {"g": "many", "v": RNG.lognormal(2, 1, 60_000).round(2), "id": 0}
    )
    df = values.unionByName(to_spark(spark, large_group)).dropna()
    profile = to_pandas(profiles.sketch_profile(df, "v", ["g"])).set_index("g")
    for name, group in (
        to_pandas(profiles.sketch_tail_shares(df, "v", ["g"]))
        .sort_values("v")
        .groupby("g")
    ):
        assert (
            group.share_at_most - group.v.rank(method="max", pct=True)
        ).abs().max() < 0.005
        assert (
            group.share_at_least - (-group.v).rank(method="max", pct=True)
        ).abs().max() < 0.005
        assert (
            group.share_at_most.is_monotonic_increasing
            and group.share_at_least.is_monotonic_decreasing
        )
        assert profile.approx_distinct[name] == pytest.approx(
            group.v.nunique(), rel=0.05
        )
        assert (
            group.v.quantile(0.945, "lower")
            <= profile.p95[name]
            <= group.v.quantile(0.955, "higher")
        )


def test_group_eligibility_requires_more_than_100_rows(values):
    eligibility = to_pandas(
        profiles.check_group_eligibility(values, "v", ["g"])
    ).set_index("g")
    assert set(eligibility.index[eligibility.passes_frequency]) == {"skewed", "signed"}
    assert set(eligibility.index[eligibility.passes_magnitude]) == {"skewed"}


def test_auc_gives_ties_half_weight(values, any_size):
    labelled_df = values.withColumn("label", F.col("id") % 3 == 0)
    auc_by_group = (
        to_pandas(separation.area_under_curve(labelled_df, "v", "label", ["g"]))
        .set_index("g")
        .auc
    )
    for group in iter_groups(labelled_df):
        expected = brute_force.auc(group.v, group.label)
        assert auc_by_group[group.g.iloc[0]] == pytest.approx(expected, nan_ok=True)


def test_lift_curve_has_every_percentage_for_any_group_size(values, any_size):
    labelled_df = values.withColumn("label", F.col("id") % 3 == 1)
    curves = to_pandas(separation.lift_curve(labelled_df, ["id"], "label", ["g"]))
    for name, curve in curves.sort_values("top_percent").groupby("g"):
        assert curve.top_percent.tolist() == list(range(1, 101))
        assert (
            curve.n_selected
            == -(-curve.top_percent * len(VALUES_BY_GROUP[name]) // 100)
        ).all()
        assert (curve.n_true == (curve.n_selected + 1) // 3).all()
    assert curves[curves.g == "single"].lift.isna().all()


def test_entropy_requires_minimum_answers_per_value(spark, any_size):
    choices = {
        "even": [[1], [2], [3], [4]] * 5,
        "fixed": [[1]] * 20,
        "few": [[1]] * 19,
        "silent": [None],
    }
    rows = [
        ("g", member, selections)
        for member, answers in choices.items()
        for selections in answers
    ]
    df = spark.createDataFrame(rows, "g string, member string, ticks array<int>")
    counts_df, grouping = groups.checkpoint_and_size_groups(
        peers.choice_counts(df, F.col("ticks"), ["g"], "member"), ["g"]
    )
    result = peers.choice_entropy(
        counts_df, grouping, "member", min_per_value=5
    ).collect()
    expected = {
        "even": pytest.approx(np.log(2)),
        "fixed": 0,
        "few": None,
        "silent": None,
    }
    assert {row.member: row.entropy for row in result} == expected
    assert {(row.group_items, row.n_values) for row in result} == {(60, 4)}


def test_digit_distance_uses_leave_one_out_baseline(spark):
    digits = {
        ("apart", "a"): [1] * 50,
        ("apart", "b"): [9] * 50,
        ("alike", "a"): [1, 2] * 25,
    }
    digits |= {
        ("alike", "b"): [1, 2] * 40,
        ("short", "a"): [1] * 49 + [0],
        ("short", "b"): [2] * 80,
    }
    rows = [
        (*key, digit)
        for key, member_digits in digits.items()
        for digit in member_digits
    ]
    df = spark.createDataFrame(rows, "g string, member string, digit int")
    distances_df = peers.digit_distances(
        peers.digit_counts(df, F.col("digit"), ["g", "member"]), ["g"]
    )
    for row in distances_df.collect():
        assert (
            row.js_distance
            == {
                "apart": pytest.approx(np.sqrt(np.log(2))),
                "alike": 0,
                "short": None,
            }[row.g]
        )


def test_consensus_unflags_common_and_partially_flagged_values(spark):
    rows = [("g", str(member), 1.0, False) for member in range(10)]
    rows += [("g", member, 30.0, True) for member in "012"] + [
        ("g", member, 20.0, True) for member in "011"
    ]
    rows += [("g", "0", 40.0, True), ("g", "1", 40.0, False)]
    df = spark.createDataFrame(rows, "g string, member string, v double, flag boolean")
    result = to_pandas(
        peers.unflag_by_consensus(df, "v", "flag", ["g"], "member", share=0.3)
    )
    assert result.v[result.is_flagged].tolist() == [20.0] * 3
