"""Tests that the isolation forest avoids extra checkpoints of score columns when only the risk is needed."""

from types import SimpleNamespace

import numpy as np
import pandas as pd

from fieldaudit import Settings
from fieldaudit.keys import SURVEY, UNIT
from fieldaudit.operators import groups, staging
from fieldaudit.plans.risk import isolation_risk
from fieldaudit.queries import inputs, risk
from tests.support import assert_same_rows, configured, to_spark


def test_isolation_risk_checkpoints_scores_once(spark, checkpoints, monkeypatch):
    pdf = pd.DataFrame(
        np.random.default_rng(5).random((80, 2)), columns=["s__haste", "s__pauses"]
    )
    scores = to_spark(
        spark,
        pdf.assign(
            interview__id=pdf.index.astype(str), survey_name="pilot", responsible="ana"
        ),
    )
    monkeypatch.setattr(
        inputs, "fieldwork", lambda *_: SimpleNamespace(settings=Settings())
    )
    monkeypatch.setattr(risk, "unit_scores", lambda _: scores)
    with configured(spark, {staging.SMALL_TABLE_ROWS: 0}):
        result = risk.unit_isolation_risk(spark, "")
    assert (
        sum(",s__haste:" in schema.replace("<", ",") for schema, _ in checkpoints) == 1
    )
    assert_same_rows(
        result,
        isolation_risk(
            *groups.checkpoint_and_size_groups(scores, SURVEY), Settings()
        ).select(*result.columns),
        UNIT,
    )
