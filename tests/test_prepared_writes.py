"""Writing the prepared tables shuffles only to deduplicate. Uses synthetic interviews."""

from fieldaudit.jobs.refreshing import refresh_prepared_tables
from fieldaudit.sources.prepared import ANSWERS, EVENTS, PreparedStore
from tests import made_up
from tests.support import get_shuffle_partitionings


def test_refresh_shuffles_only_to_deduplicate(spark, tmp_path, written):
    raw = made_up.write_raw_tables(
        spark,
        tmp_path / "raw",
        made_up.events("i1") * 2 + made_up.events("i2", version="hh_2"),
    )
    store = PreparedStore(spark, str(tmp_path / "store"))
    load_id = refresh_prepared_tables(raw, store)
    events, answers = (
        written[f"{store.path}/{table.name}/load={load_id}"]
        for table in (EVENTS, ANSWERS)
    )
    assert (
        len(get_shuffle_partitionings(events)),
        len(get_shuffle_partitionings(answers)),
    ) == (1, 3)
    assert sorted(
        store.versions().select("survey_version", "event_rows").collect()
    ) == [("hh_1", 15), ("hh_2", 15)]
