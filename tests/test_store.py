"""Test the Parquet files written by Store."""

import pyarrow.parquet as pq
import pytest

from fieldaudit.sources.store import Store, TableSpec


@pytest.mark.parametrize(
    "write", [Store.write, Store.write_arranged, Store.write_sorted]
)
def test_loads_are_compressed_with_zstd(spark, tmp_path, write):
    store = Store(spark, str(tmp_path))
    table = TableSpec("numbers", "id bigint", searched_by=["id"])
    with store.new_load("numbers") as load:
        write(store, table, load, spark.range(100, numPartitions=2))
    files = tmp_path.glob("numbers/*/*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}
    assert sorted(row.id for row in store.read(table).collect()) == list(range(100))
