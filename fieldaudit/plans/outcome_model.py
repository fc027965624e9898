"""Train a classifier on past review outcomes to predict fabrication from the scores.

The train/test split is time-based to match production use: the model is trained on verdicts
reached before a cutoff date and tested on later ones.
"""

import logging
import math
from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.clock import timestamp_ntz_literal
from fieldaudit.keys import UNIT
from fieldaudit.operators import separation, staging
from fieldaudit.plans.reviews import with_review_outcomes
from fieldaudit.plans.risk import get_score_columns

logger = logging.getLogger(__name__)

# Scores are non-negative, so a negative sentinel lets the trees split on missing values.
_MISSING_SENTINEL = -1.0
_EXAMPLES_PER_TASK = 20_000
_MIN_TASKS = 8


def predict_fake_probabilities(
    scores: DataFrame, reviews: DataFrame, train_before: datetime, seed: int = 42
) -> DataFrame:
    """Return each unit's ``data_split``, ``is_fake`` and ``fake_probability``, using one model for all surveys."""
    data_split = (
        F.when(F.col("is_fake").isNull(), "unreviewed")
        .when(F.col("decided_at") < timestamp_ntz_literal(train_before), "train")
        .otherwise("test")
    )
    features = F.array(
        *(
            F.coalesce(name, F.lit(_MISSING_SENTINEL))
            for name in get_score_columns(scores)
        )
    )
    is_train = F.col("data_split") == "train"
    units, train_counts = staging.checkpoint_with_metrics(
        with_review_outcomes(scores, reviews).select(
            *UNIT, data_split.alias("data_split"), "is_fake", features.alias("features")
        ),
        examples=F.count_if(is_train),
        fakes=F.count_if(is_train & F.col("is_fake")),
    )
    output_columns = [*UNIT, "data_split", "is_fake"]
    if train_counts["fakes"] in (0, train_counts["examples"]):
        prior = (train_counts["fakes"] + 1) / (train_counts["examples"] + 2)
        return units.select(*output_columns, F.lit(prior).alias("fake_probability"))

    units = units.withColumn("features", array_to_vector(F.col("features")))
    # Random forest sampling depends on row position, so fix the partitioning and sort order for reproducibility.
    num_partitions = max(
        math.ceil(train_counts["examples"] / _EXAMPLES_PER_TASK), _MIN_TASKS
    )
    training_data = (
        units.where(is_train)
        .repartition(num_partitions, *UNIT)
        .sortWithinPartitions(*UNIT)
    )
    classifier = RandomForestClassifier(
        numTrees=100, maxDepth=6, minInstancesPerNode=2, seed=seed
    )
    model = classifier.fit(
        staging.checkpoint(
            training_data.withColumn("label", F.col("is_fake").cast("double"))
        )
    )
    probability = vector_to_array(F.col("probability"))[1]
    # Copy the model to drop its training summary, which references the session and can't be serialized to tasks.
    return (
        model.copy()
        .transform(units)
        .select(*output_columns, probability.alias("fake_probability"))
    )


def evaluate_model(probabilities: DataFrame) -> DataFrame:
    """Compute ROC AUC for the train and test splits."""
    labelled = probabilities.dropna(subset="is_fake")
    return separation.area_under_curve(
        labelled, "fake_probability", "is_fake", ["data_split"]
    )


def write_model_metrics(probabilities: DataFrame, output_dir: str) -> None:
    """Log the :func:`evaluate_model` metrics and write them to a new directory as CSV."""
    metrics = staging.checkpoint(evaluate_model(probabilities))
    metrics.write.csv(output_dir, header=True)
    for row in metrics.collect():
        logger.info(
            "%s: AUC %s on %d fake, %d genuine",
            row.data_split,
            row.auc,
            row.n_true,
            row.n_false,
        )
