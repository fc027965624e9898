"""Store each synced event exactly once, and incrementally update live tables from new events."""

from collections.abc import Sequence
from functools import partial
from itertools import count
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldaudit.functions.numbers import bitset_index_and_mask
from fieldaudit.keys import EVENT, INTERVIEW, VERSION
from fieldaudit.operators import staging
from fieldaudit.operators.sieves import BloomFilter
from fieldaudit.sources import prepared
from fieldaudit.sources.paradata import prepare_events, reorder_columns_for_shuffle
from fieldaudit.sources.store import LOAD_ID_COLUMN, Store, TableSpec, get_load_ids
from fieldaudit.sources.tables import SCHEMAS
from fieldaudit.streaming.batches import start_micro_batch_query

RAW_EVENTS = TableSpec(
    "paradata", SCHEMAS["paradata"], divided_by=VERSION, searched_by=["interview__id"]
)
# Index of the interviews that received events in each load.
ARRIVALS = TableSpec(
    "arrivals",
    "interview__id string, survey_name string",
    searched_by=["interview__id"],
)

# Batches with at most this many interviews use an IN filter for Parquet predicate pushdown.
_MAX_IN_FILTER_IDS = 2000


class LiveTable(Protocol):
    """A stored table that is incrementally updated from the event log."""

    def update(
        self,
        store: Store,
        load_id: int,
        existing_events: DataFrame,
        new_events: DataFrame,
    ) -> None:
        """Write the changes caused by ``new_events``, given the ``existing_events`` of the same interviews.

        The load's :data:`ARRIVALS` lists them. For very large batches, ``existing_events`` may partly cover others too.
        """

    def merge(
        self, store: Store, load_id: int, replaced_load_ids: Sequence[int]
    ) -> None:
        """Compact the most recent loads, given by ``replaced_load_ids``, into a single load."""

    def read(self, store: Store) -> DataFrame:
        """Return the table's current rows."""


def read_event_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw events from Parquet files as they arrive in a folder.

    ``maxFileAge`` is raised because copied files keep their timestamps, and Spark skips those over a week behind.
    """
    reader = spark.readStream.schema(SCHEMAS["paradata"])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="365000d"
    ).parquet(folder)


class EventLog(Store):
    """A store that updates events and their live tables in the same load.

    Events are prepared before storage if ``questions`` is given, and stored raw otherwise. A batch reads only
    the loads containing events for its interviews. Every ``fan_in`` loads in a size tier are compacted into
    one load sorted by interview, so the number of active loads grows logarithmically with the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        questions: DataFrame | None = None,
        live_tables: Sequence[LiveTable] = (),
        fan_in: int = 8,
    ) -> None:
        super().__init__(spark, path)
        self._fan_in = max(fan_in, 2)
        self._questions = questions
        self._live_tables = live_tables
        self._table = RAW_EVENTS if questions is None else prepared.EVENTS

    def start(
        self, paradata: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of raw events; see :func:`start_micro_batch_query`."""
        return start_micro_batch_query(
            paradata, self.absorb, self.path, trigger_interval
        )

    def events(self) -> DataFrame:
        """Return all stored events."""
        return self.read(self._table).drop(LOAD_ID_COLUMN)

    def absorb(self, paradata: DataFrame) -> None:
        """Ingest one batch of raw events, deduplicating within the batch and against stored events."""
        interviews, metrics = staging.checkpoint_with_metrics(
            paradata.select(*INTERVIEW).distinct()
        )
        pushdown_filter = (
            _build_interview_filter(interviews)
            if metrics["rows"] <= _MAX_IN_FILTER_IDS
            else F.lit(True)
        )
        # Use a Bloom filter when the interviews can't be broadcast: an exact join's shuffles would outweigh its savings.
        bloom_filter = (
            None if staging.is_broadcast(interviews) else BloomFilter.of(interviews)
        )

        def filter_to_batch(stored: DataFrame) -> DataFrame:
            if bloom_filter:
                return bloom_filter.passing(
                    stored.where(pushdown_filter).dropna(subset=INTERVIEW)
                )
            return stored.where(pushdown_filter).join(
                staging.prepare_lookup(interviews), INTERVIEW, "left_semi"
            )

        existing_events = filter_to_batch(
            self.read(
                self._table, get_load_ids(filter_to_batch(self.read(ARRIVALS)))
            ).drop(LOAD_ID_COLUMN)
        )
        events_to_write = _filter_new_events(paradata, existing_events)
        if self._questions is not None:
            events_to_write = prepare_events(events_to_write, self._questions)
        with self.new_load("events") as load_id:
            staging.run_in_parallel(
                self.spark,
                partial(self.write_arranged, self._table, load_id, events_to_write),
                partial(self.write, ARRIVALS, load_id, interviews),
            )
            new_events = self.read(self._table, [load_id]).drop(LOAD_ID_COLUMN)
            staging.run_in_parallel(
                self.spark,
                *(
                    partial(table.update, self, load_id, existing_events, new_events)
                    for table in self._live_tables
                ),
            )
        self.compact()

    def compact(self) -> None:
        """Compact each size tier with at least ``fan_in`` loads. A compacted load acts as one larger batch."""
        for tier in count():
            tier_by_load = {
                load_id: int(label.partition("-")[2] or 0)
                for load_id, label in self.loads().items()
            }
            if tier > max(tier_by_load.values(), default=-1):
                return
            if list(tier_by_load.values()).count(tier) >= self._fan_in:
                self._merge(
                    [
                        load_id
                        for load_id in tier_by_load
                        if tier_by_load[load_id] <= tier
                    ],
                    f"events-{tier + 1}",
                )

    def _merge(self, replaced_load_ids: Sequence[int], label: str) -> None:
        with self.new_load(label, replacing=replaced_load_ids) as load_id:
            staging.run_in_parallel(
                self.spark,
                partial(
                    self.write_sorted,
                    self._table,
                    load_id,
                    self.read(self._table, replaced_load_ids),
                ),
                partial(
                    self.write_sorted,
                    ARRIVALS,
                    load_id,
                    self.read(ARRIVALS, replaced_load_ids)
                    .drop(LOAD_ID_COLUMN)
                    .distinct(),
                ),
                *(
                    partial(table.merge, self, load_id, replaced_load_ids)
                    for table in self._live_tables
                ),
            )


def _filter_new_events(paradata: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return deduplicated events that aren't stored yet, using one range shuffle by survey and interview.

    Stored events are encoded as bitmaps, one row per 64 consecutive event orders, sorted ahead of those events.
    """
    event_order = F.col("event_order")
    word_index, bit_mask = bitset_index_and_mask(event_order)
    bitmaps = (
        existing_events.dropna(subset=EVENT)
        .groupBy(*INTERVIEW, word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_seen"))
    )
    combined = staging.union(
        [paradata.withColumn("_word", word_index), staging.checkpoint(bitmaps)]
    )
    partitioned = staging.into_ranges(
        reorder_columns_for_shuffle(combined), ["survey_name", "interview__id", "_word"]
    )
    window = Window.partitionBy(*INTERVIEW, "_word").orderBy(
        event_order.asc_nulls_first()
    )
    is_first = (F.row_number().over(window) == 1) | ~event_order.eqNullSafe(
        F.lag(event_order).over(window)
    )
    is_stored = F.coalesce(
        F.first("_seen").over(window).bitwiseAND(bit_mask) != 0, F.lit(False)
    )
    is_new = F.col("_seen").isNull() & is_first & ~is_stored
    return (
        partitioned.withColumn("_is_unseen", is_new)
        .where("_is_unseen")
        .select(*paradata.columns)
    )


def _build_interview_filter(interviews: DataFrame) -> Column:
    id_literals = (
        f"string(X'{(row.interview__id or '').encode().hex()}')"
        for row in interviews.collect()
    )
    return F.expr(f"interview__id IN ({', '.join(id_literals) or 'NULL'})")
