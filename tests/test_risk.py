"""End-to-end scoring tests: documented properties, reports and detection of fake interviews."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldaudit import Settings
from fieldaudit.keys import UNIT
from fieldaudit.operators import staging
from fieldaudit.plans import outcome_model, reviews
from fieldaudit.plans.fieldwork import Fieldwork
from fieldaudit.plans.risk import Scores
from fieldaudit.queries import inputs
from fieldaudit.queries import reviews as review_queries
from fieldaudit.queries import risk as queries
from fieldaudit.queries.scores import item_score_table
from fieldaudit.settings import SettingsError
from fieldaudit.sources.tables import RawTables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    configured,
    get_data_folder,
    run_reference_query,
    to_pandas,
)


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def scores(spark, folder) -> Scores:
    return Scores.of(inputs.fieldwork(spark, folder))


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    return RawTables(spark, folder).read("review_outcomes")


@pytest.fixture
def known_risk(scores, monkeypatch) -> pd.DataFrame:
    """Return each unit's risk and patch `Scores.of` so queries in the test reuse the precomputed scores."""
    monkeypatch.setattr(Scores, "of", lambda fieldwork: scores)
    return to_pandas(scores.risk(Settings()))


def assert_risk_matches_factors(risk: pd.DataFrame) -> None:
    assert (
        risk.notna().all(axis=None)
        and risk.isolation_score.between(0, 1, "right").all()
    )
    for _, survey in risk.groupby("survey_name"):
        capped = survey.isolation_score.clip(
            upper=survey.isolation_score.quantile(0.95)
        )
        expected = brute_force.rescaled(
            brute_force.rescaled(capped) * survey.responsible_score
        )
        assert survey.unit_risk_score.to_numpy() == pytest.approx(expected.to_numpy())


def test_scores_are_unchanged_by_survey_filter_duplicates_and_large_data_paths(
    spark, folder, scores
):
    survey_filter = F.col("survey_name") == "tavesh_panel"
    raw = RawTables(spark, folder)
    raw.paradata = raw.paradata.unionByName(raw.paradata).where(survey_filter)
    with configured(spark, {staging.SMALL_TABLE_ROWS: 0, staging.POINTS_PER_TILE: 150}):
        survey_risk = to_pandas(Scores.of(Fieldwork.from_raw(raw)).risk(Settings()))
    assert len(survey_risk) > 100
    assert_same_rows(
        survey_risk,
        scores.risk(Settings()).where(survey_filter).select(*survey_risk.columns),
        UNIT,
        tolerance=0,
    )


def test_isolation_scores_correlate_with_reference_isolation_forest(scores):
    units = to_pandas(scores.risk(Settings()))
    for _, survey in (
        units.groupby("survey_name")
        .filter(lambda group: len(group) >= 100)
        .groupby("survey_name")
    ):
        unit_scores = survey.filter(like="s__").astype(float)
        standardized = (
            ((unit_scores - unit_scores.mean()) / unit_scores.std(ddof=0))
            .fillna(0)
            .to_numpy()
        )
        ranks = [
            survey.isolation_score.rank(),
            pd.Series(brute_force.isolation_forest_scores(standardized)).rank(),
        ]
        assert np.corrcoef(ranks)[0, 1] > 0.9


def test_fakes_rank_higher_than_genuine_interviews(scores, outcomes):
    risk = scores.risk(Settings())
    mean_risk = (
        to_pandas(reviews.with_review_outcomes(risk, outcomes))
        .groupby("is_fake")
        .unit_risk_score.mean()
    )
    assert mean_risk[True] > mean_risk[False]
    lift = to_pandas(reviews.lift_at_top(risk, outcomes)).query("top_percent == 20")
    assert lift.n_fake.sum() > 1.5 * (lift.prevalence * lift.n_selected).sum()


def test_custom_scores_affect_risk_unless_excluded(scores):
    extended_scores = scores._replace(
        units=scores.units.withColumn("s__own", F.ascii("interview__id"))
    )
    baseline, excluded, included = (
        to_pandas(run.risk(settings)).sort_values(UNIT).unit_risk_score.tolist()
        for run, settings in [
            (scores, Settings()),
            (extended_scores, Settings(excluded_scores=["s__own"])),
            (extended_scores, Settings()),
        ]
    )
    assert baseline == excluded != included


def test_outcome_model_predicts_later_reviews_without_label_leakage(scores, outcomes):
    cutoff = datetime(2024, 4, 15)
    report = scores.report()
    predictions = outcome_model.predict_fake_probabilities(report, outcomes, cutoff)
    auc_by_split = {
        row.data_split: row.auc
        for row in outcome_model.evaluate_model(predictions).collect()
    }
    assert auc_by_split["test"] > 0.7
    flipped_outcomes = outcomes.withColumn(
        "is_fake", F.col("is_fake") != (F.col("reviewed_at") >= cutoff.isoformat())
    )
    predictions_after_flip = outcome_model.predict_fake_probabilities(
        report, flipped_outcomes, cutoff
    )
    assert_same_rows(
        predictions_after_flip.drop("is_fake"),
        predictions.drop("is_fake"),
        UNIT,
        tolerance=0,
    )
    single_class_predictions = outcome_model.predict_fake_probabilities(
        report, outcomes.where("NOT is_fake"), cutoff
    )
    assert to_pandas(single_class_predictions).fake_probability.nunique() == 1


def test_model_quality_and_score_agreement_are_reported(
    spark, folder, known_risk, tmp_path
):
    predictions = to_pandas(
        review_queries.review_outcome_model(spark, folder, str(tmp_path / "quality"))
    )
    assert (
        len(predictions) == len(known_risk)
        and predictions.fake_probability.between(0, 1).all()
    )
    metrics = pd.concat(map(pd.read_csv, tmp_path.glob("quality/*.csv"))).set_index(
        "data_split"
    )
    test_split = predictions[predictions.data_split == "test"]
    assert metrics.auc["test"] == pytest.approx(
        brute_force.auc(test_split.fake_probability, test_split.is_fake)
    )

    labelled_units = known_risk.merge(predictions).dropna(subset="is_fake")
    agreement = to_pandas(review_queries.score_review_agreement(spark, folder)).dropna(
        subset="auc"
    )
    unit_score_agreement = agreement[agreement.score_name.isin(labelled_units.columns)]
    assert len(unit_score_agreement) > 40
    for row in unit_score_agreement.itertuples():
        survey_units = labelled_units[
            labelled_units.survey_name == row.survey_name
        ].dropna(subset=row.score_name)
        assert row.auc == pytest.approx(
            brute_force.auc(survey_units[row.score_name], survey_units.is_fake)
        )


def test_monitoring_uses_first_active_event_as_unit_start_time(
    spark, folder, known_risk
):
    first_events = (
        run_reference_query("active_events", folder)
        .sort_values("event_order")
        .drop_duplicates("interview__id")
    )
    start_events = first_events.merge(
        run_reference_query("interviewing_events", folder),
        on=["interview__id", "event_order"],
    )
    units = known_risk.merge(
        start_events[["interview__id", "timestamp_local", "timestamp_utc"]]
    )
    units["period_start"] = units.timestamp_local.dt.to_period(
        "W"
    ).dt.start_time.dt.date
    weekly_groups = units.rename(columns={"responsible": "group_name"}).groupby(
        ["survey_name", "group_name", "period_start"]
    )
    expected = weekly_groups.unit_risk_score.agg(
        n_units="size", mean_risk="mean"
    ).reset_index()
    monitor_df = review_queries.risk_monitor(spark, folder).where(
        "group_kind = 'interviewer' AND period_kind = 'week'"
    )
    assert_same_rows(monitor_df.select(*expected.columns), expected)

    warned = units.merge(
        pd.read_parquet(f"{folder}/field_staff.parquet").dropna(subset="warned_at")
    )
    risk_before = warned[warned.timestamp_utc < warned.warned_at].unit_risk_score
    effect = to_pandas(review_queries.warning_effect(spark, folder))
    assert (effect.n_before.sum(), effect.n_after.sum()) == (
        len(risk_before),
        len(warned) - len(risk_before),
    )
    assert (effect.n_before * effect.mean_risk_before).sum() == pytest.approx(
        risk_before.sum()
    )


def test_unknown_excluded_score_raises_settings_error(scores):
    with pytest.raises(SettingsError, match="s__first_digti"):
        scores.risk(Settings(excluded_scores=["s__first_digit", "s__first_digti"]))
