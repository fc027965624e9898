"""Feature matrices are built with a single shuffle of the items."""

from fieldaudit.operators import staging
from fieldaudit.plans.matrices import FeatureMatrices
from tests.support import configured, get_shuffle_partitionings


def test_items_are_shuffled_once_with_partitions_sized_by_cell_count(spark):
    items = spark.range(12).selectExpr(
        "'pilot' AS survey_name",
        "string(id DIV 2) AS interview__id",
        "'' AS roster_level",
        "'ana' AS responsible",
        "if(id % 2 = 0, 'b', 'a') AS variable_name",
        "id AS varied",
        "1 AS constant",
    )
    with configured(spark, {staging.ROWS_PER_PARTITION: 2}):
        matrix_df = FeatureMatrices.of(
            items, ["varied", "constant"], min_cells=6
        ).rows()
        num_partitions = staging.partitions_for(items, 24)
    assert get_shuffle_partitionings(matrix_df) == [
        f"interview__id, roster_level, responsible, survey_name, {num_partitions}"
    ]
    assert sorted(matrix_df.where("interview__id = '1'").collect()) == [
        ("pilot", "constant", "1", "", "ana", [], []),
        ("pilot", "varied", "1", "", "ana", ["a", "b"], [3.0, 2.0]),
    ]
