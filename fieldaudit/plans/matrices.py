"""Item features as matrices with one column per question, as input for column-wise detectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.operators import staging
from fieldaudit.operators.profiles import cell_usability

_MATRIX_KEYS = ["survey_name", "feature_name"]
_ROW_KEYS = ["interview__id", "roster_level", "responsible"]
_COLUMN_KEYS = [*_MATRIX_KEYS, "variable_name"]


@dataclass(frozen=True)
class FeatureMatrices:
    """One matrix per survey and feature, stored in long format as non-null ``cells`` because questions vary."""

    cells: DataFrame

    @classmethod
    def of(
        cls,
        items: DataFrame,
        features: Sequence[str],
        condition: Column | None = None,
        min_cells: int = 100,
        drop_columns: bool = True,
    ) -> FeatureMatrices:
        """Build matrices from the items that match ``condition``.

        With ``drop_columns``, a column needs at least ``min_cells`` cells and three distinct values to be kept.
        """
        key_columns = ["survey_name", *_ROW_KEYS, "variable_name"]
        filtered = items if condition is None else items.where(condition)
        filtered = staging.stage_table(
            filtered.select(*key_columns, *(F.col(f).cast("double") for f in features)),
            "items",
        )
        cell_count = sum(filtered.agg(*map(F.count, features)).first())
        # Repartition by row key before unpivoting to avoid shuffling the much larger set of cells.
        partitioned = filtered.repartition(
            staging.partitions_for(filtered, cell_count), *_ROW_KEYS, "survey_name"
        )
        cells = _unpivot_features(partitioned, key_columns, features)
        if not drop_columns:
            return cls(cells.withColumn("is_kept", F.lit(True)))
        return cls(
            staging.attach(
                cells,
                cell_usability(
                    _unpivot_features(filtered, key_columns, features),
                    _COLUMN_KEYS,
                    min_cells,
                ),
                _COLUMN_KEYS,
            )
        )

    def rows(self) -> DataFrame:
        """Return all matrix rows, with ``variable_names`` and ``cell_values`` arrays for the retained columns."""
        retained_cells = F.sort_array(
            F.collect_list(F.when(F.col("is_kept"), F.struct("variable_name", "cell")))
        )
        rows = self.cells.groupBy(*_ROW_KEYS, *_MATRIX_KEYS).agg(
            retained_cells.alias("kept")
        )
        return rows.selectExpr(
            *_MATRIX_KEYS,
            *_ROW_KEYS,
            "kept.variable_name AS variable_names",
            "kept.cell AS cell_values",
        )

    def table(self, survey: str, feature: str) -> DataFrame:
        """Pivot one matrix to a column per retained question. Dropping columns never removes rows."""
        cells = self.cells.where(
            (F.col("survey_name") == survey) & (F.col("feature_name") == feature)
        )
        variable_names = sorted(
            name
            for (name,) in cells.where("is_kept")
            .select("variable_name")
            .distinct()
            .collect()
        )
        if not variable_names:
            return cells.select(*_ROW_KEYS).distinct()
        return (
            cells.groupBy(*_ROW_KEYS).pivot("variable_name", variable_names).max("cell")
        )


def _unpivot_features(
    items: DataFrame, key_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return one row per item and non-null feature. Unlike ``unpivot``, this preserves the input partitioning."""
    cells = (
        F.struct(F.lit(name).alias("feature_name"), F.col(name).alias("cell"))
        for name in features
    )
    return items.select(*key_columns, F.inline(F.array(*cells))).dropna(subset="cell")
