"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from fieldaudit.keys import ITEM, QUESTION
from fieldaudit.queries import distributions, outliers
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_dirty_data_folder,
    to_pandas,
)


def test_approx_profiles_are_within_error_bounds(spark):
    values_by_question = (
        run_reference_query("numeric_answers", get_dirty_data_folder())
        .groupby(QUESTION)
        .value_num
    )
    profiles = distributions.approx_variable_profile(
        spark, get_dirty_data_folder()
    ).collect()
    assert len(profiles) == values_by_question.ngroups
    for row in profiles:
        values = values_by_question.get_group(row[:2])
        assert row[2:5] == (len(values), values.min(), values.max())
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.95), row[6:]):
            assert (
                (values < estimate).mean() - 0.005
                <= probability
                <= (values <= estimate).mean() + 0.005
            )


def test_approx_tail_shares_are_within_error_bounds(spark):
    tails = to_pandas(outliers.approx_duration_tails(spark, get_dirty_data_folder()))
    columns = [*ITEM, "answer_duration"]
    assert_same_rows(
        tails[columns],
        run_reference_query("item_durations", get_dirty_data_folder())[columns],
    )
    for share_col, flag_col, ascending in (
        ("share_at_most", "is_fast", True),
        ("share_at_least", "is_slow", False),
    ):
        exact = tails.groupby(QUESTION).answer_duration.rank(
            "max", ascending=ascending, pct=True
        )
        assert (tails[share_col] - exact).abs().max() <= 0.005 and (
            tails[flag_col] == (tails[share_col] <= 0.05)
        ).all()


def test_box_cox_lambdas_fit_as_well_as_grid_search(spark):
    def compute_log_likelihood(shifted: np.ndarray, power: float) -> float:
        log_values = np.log(shifted)
        centred = log_values - log_values.mean()
        return (
            -log_values.mean()
            - np.log((np.expm1(power * centred) / power if power else centred).var())
            / 2
        )

    answers = to_pandas(distributions.box_cox_answers(spark, get_dirty_data_folder()))
    assert len(answers) == len(
        run_reference_query("numeric_answers", get_dirty_data_folder())
    )
    for _, group in answers.dropna(subset="fitted_lambda").groupby(QUESTION):
        grid_max = max(
            compute_log_likelihood(group.shifted.to_numpy(), power)
            for power in np.linspace(-5, 5, 200)
        )
        assert (
            compute_log_likelihood(
                group.shifted.to_numpy(), group.fitted_lambda.iloc[0]
            )
            >= grid_max - 0.001
        )
        assert (
            group.transformed.mean(),
            group.transformed.std(ddof=0),
        ) == pytest.approx((0, 1), abs=1e-6)
