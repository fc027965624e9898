"""Tests for the scheduled jobs, run through the CLI on a synthetic survey."""

from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from fieldaudit import Consent, Settings
from fieldaudit.cli import PASSWORD_ENV_VAR, main
from fieldaudit.jobs.backlog import Backlog
from fieldaudit.jobs.refreshing import read_latest_scores
from fieldaudit.settings import SettingsError
from fieldaudit.sources.exports import Selection
from fieldaudit.sources.prepared import PreparedStore
from fieldaudit.sources.store import Store
from tests import made_up

APRIL = datetime(2024, 4, 2)


def run(command: str, **options) -> int:
    arguments = [command]
    for name, value in options.items():
        arguments += [
            f"--{name.replace('_', '-')}",
            *(value if isinstance(value, list) else [str(value)]),
        ]
    return main(arguments)


@pytest.fixture
def tables(spark, tmp_path) -> dict:
    """Write three March interviews, an April cut-off event for one of them, and a new April interview."""
    rows = (
        made_up.events("whole")
        + made_up.events("short", version="hh_2")[:3]
        + made_up.events("ended")[1:]
    )
    rows += made_up.events("ended", event="RejectedByHQ", received_at=APRIL)[:1]
    rows += made_up.events("new", received_at=APRIL)
    raw = made_up.write_raw_tables(spark, tmp_path / "raw", rows)
    return {"tables": raw.folder, "wide_tables": raw.wide_names}


def test_settings_are_parsed_from_toml():
    settings = Settings.from_toml("""
        consent = { variable = "agrees", answer = 1 }
        features = { gps = false, answer_position = true }
        contamination = { answer_changed = 0.12, answer_duration = "auto" }
        """)
    assert settings.consent == Consent("agrees", "1")
    assert (
        settings.uses("answer_position")
        and settings.uses("first_digit")
        and not settings.uses("gps")
    )
    contamination_levels = [
        settings.contamination_of(name)
        for name in ("answer_changed", "answer_duration", "gps")
    ]
    assert contamination_levels == [0.12, "auto", 0.11]


@pytest.mark.parametrize(
    "text",
    [
        "speed = 1",
        "features.gsp = true",
        "contamination.gps = 11",
        "excluded_scores = ['gps']",
        "gps_detector = 'x'",
    ],
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(SettingsError):
        Settings.from_toml(text)


def test_loads_with_labelled_markers_remain_committed(spark, tmp_path):
    made_up.write_files(
        tmp_path, {"_started/00000001": b"", "_finished/00000001-as-of-x": b""}
    )
    store = Store(spark, tmp_path)
    with store.new_load("next"):
        assert store.loads() == {1: "as-of-x"}
    assert store.loads() == {1: "as-of-x", 2: "next"}


def test_score_exports_writes_reports(spark, tmp_path, monkeypatch):
    # Dummy password used only by this test.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "plum-tree")
    log = made_up.make_event_log(made_up.events("i3")[:3])
    export_files = {
        "pilot/hh_1_Paradata_All.zip": made_up.make_event_archive("i1", "i2"),
        "pilot/hh_1_Tabular_All.zip": made_up.make_answer_archive("i1", "i2"),
        "pilot/hh_2_Paradata_All.zip": made_up.make_encrypted_zip(
            "paradata.tab", log, "plum-tree"
        ),
        "pilot/hh_2_STATA_All.zip": made_up.make_answer_archive("i3", stata=True),
        "unfinished/hh_1_Paradata_All.zip": made_up.make_event_archive("i4"),
    }
    made_up.write_files(tmp_path / "exports", export_files)
    folders = {"exports": tmp_path / "exports", "output": tmp_path / "out"}

    assert run("score-exports", **folders) == 1
    assert run("score-exports", **folders, surveys="unfinished") == 1
    assert not list(folders["output"].glob("*/*.csv"))
    assert run("score-exports", **folders, versions="all", feature_scores=[]) == 0
    risk, features = (
        pd.read_csv(path) for path in sorted(folders["output"].glob("*/*.csv"))
    )
    assert risk.to_numpy().tolist() == [
        ["i1", "ana", 0],
        ["i2", "ana", 0],
        ["i3", "ana", 100],
    ]
    assert features.s__number_answered.tolist() == [5, 5, 2]
    skipped = pd.concat(
        map(pd.read_csv, max(folders["output"].glob("_skipped/*")).glob("*.csv"))
    )
    assert skipped[["file_path", "reason"]].to_numpy().tolist() == [
        ["unfinished/hh_1", "incomplete version"]
    ]


def test_import_accepts_flat_survey_folder_and_fails_if_nothing_is_loaded(
    spark, tmp_path
):
    folder = tmp_path / "pilot"
    store = PreparedStore(spark, tmp_path / "store")
    made_up.write_files(
        folder, {"hh_1_Paradata_All.zip": made_up.make_event_archive("i1")}
    )
    assert run("import-exports", exports=folder, store=store.path) == 1
    made_up.write_files(
        folder, {"hh_1_Tabular_All.zip": made_up.make_answer_archive("i1")}
    )
    assert run("import-exports", exports=folder, store=store.path) == 0
    assert [
        (row.survey_name, row.event_rows) for row in store.versions().collect()
    ] == [("pilot", 15)]

    stale_report = (
        tmp_path / "out" / "survey_name=pilot" / "unit_risk_score_feature_score.csv"
    )
    made_up.write_files(
        stale_report.parent, {stale_report.name: b"interview__id\ngone\n"}
    )
    assert run("score-store", store=store.path, output=tmp_path / "out") == 0
    assert pd.read_csv(stale_report).interview__id.tolist() == ["i1"]


def test_refresh_replaces_only_the_versions_with_new_events(spark, tmp_path, tables):
    store = PreparedStore(spark, tmp_path / "store")
    run("refresh-tables", **tables, store=store.path, as_of="2024-04-01")
    run("refresh-tables", **tables, store=store.path)
    run("refresh-tables", **tables, store=store.path)
    assert {
        row.survey_version: (row.load, row.event_rows)
        for row in store.versions().collect()
    } == {
        "hh_1": (2, 45),
        "hh_2": (1, 3),
    }
    assert store.tables().events.count() == 48
    assert store.tables(Selection(versions=["hh_2"])).events.count() == 3


def test_rescoring_inserts_updates_and_removes_units(spark, tmp_path, tables):
    store = Store(spark, tmp_path / "scores")
    run("refresh-scores", **tables, store=store.path, as_of="2024-04-01")
    previous_scores = {
        row.interview__id: row.unit_risk_score
        for row in read_latest_scores(store).collect()
    }
    run("refresh-scores", **tables, store=store.path)
    run("refresh-scores", **tables, store=store.path)
    assert set(previous_scores) == {"whole", "short", "ended"}
    assert {
        row.interview__id: row[3:] for row in read_latest_scores(store).collect()
    } == {
        "whole": (False, previous_scores["whole"], 0),
        "short": (False, previous_scores["short"], 100),
        "new": (True, None, 0),
    }

    review = {
        "review_id": 1,
        "interview__id": "short",
        "reviewed_at": APRIL,
        "is_fake": True,
    }
    pq.write_table(
        made_up.table("review_outcomes", [review]),
        f"{tables['tables']}/review_outcomes.parquet",
    )
    backlog = Backlog(spark, tmp_path / "backlog")
    run("update-backlog", **tables, scores=store.path, store=backlog.path)
    statuses = {row.interview__id: row.status for row in backlog.entries().collect()}
    assert statuses == {"short": "closed", "whole": "open", "new": "open"}

    (tmp_path / "refusals.toml").write_text(
        'consent = { variable = "consent", answer = 2 }'
    )
    run(
        "refresh-scores",
        **tables,
        store=store.path,
        settings=tmp_path / "refusals.toml",
    )
    assert read_latest_scores(store).collect() == []
