"""Benchmark decontamination: detect benchmark passages in training data, tolerating word substitutions.

Matching uses spaced seeds. A seed hashes the words at the 1 positions of a mask and skips the 0 positions.
Documents and benchmark items are joined on their seeds, and each candidate alignment is verified word by
word. Case and punctuation are ignored.

The corpus is scanned once. A size-capped Bloom filter drops almost all corpus seeds map-side, so only the
regions around candidate hits are staged and joined, and the benchmark can be any size. Regions are sliced to
the range each item can align with, so a document containing an entire benchmark isn't copied once per item.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm import ragged
from fieldaudit.llm.samples import exclude_ids
from fieldaudit.llm.words import (
    Words,
    map_texts,
    split_at_punctuation,
    text_chunks,
    sanitise_text,
    window_hashes,
)
from fieldaudit.operators import staging

# These masks guarantee a hit on any 8 words with one substitution, 12 with two, 15 with three or 20 with four.
SEED_MASKS = ("111111", "1110111", "11011011", "11101000011")

# Number of words an overlap can be extended past its outermost seeds.
_REGION_MARGIN_WORDS = 48
# The Bloom filter uses one long per seed, capped at 2 ** 22. Each shift extracts a bit position from the seed.
_MAX_FILTER_INDEX_BITS = 22
_BIT_SHIFTS = (0, 6, 12, 18)
_SEEDED_ITEM_SCHEMA = "words array<long>, seeds array<struct<seed: long, at: long>>"
_OVERLAP_COLUMNS = ["start", "end", "matched_words", "overlap_words", "item_words"]


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 12,
    min_share: float = 0.8,
) -> DataFrame:
    """Find overlaps between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    An overlap is the segment of an alignment that maximises matches minus substitutions, with ties going to
    the longest. It is reported if at least ``min_words`` words match, or ``min_share`` of a shorter item.
    Returns the best overlap per item and document region: both ids, ``start`` and ``end`` as code point
    offsets, ``matched_words``, ``overlap_words`` and ``item_words``.

    Texts are never truncated. Null or empty texts never match, nor do items shorter than a seed (six words).
    Items are deduplicated, but duplicate documents produce duplicate rows. Null ids are preserved. Either
    input may be empty.
    """
    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        "item_id",
        map_texts(_build_seeded_items, _SEEDED_ITEM_SCHEMA, "text").alias("seeded"),
    )
    items, metrics = staging.checkpoint_with_metrics(
        items.select(
            F.monotonically_increasing_id().alias("item"), "item_id", "seeded.*"
        ),
        seeds=F.sum(F.array_size("seeds")),
    )
    n_seeds = metrics["seeds"] or 0
    item_seeds = items.select(
        "item",
        F.size("words").alias("length"),
        F.inline("seeds").alias("seed", "item_at"),
    )

    texts = documents.select("doc_id", sanitise_text("text").alias("text"))
    id_field = _field_ddl(documents, "doc_id")
    regions = texts.mapInArrow(
        functools.partial(
            _find_candidate_regions, _build_bloom_filter(item_seeds, n_seeds)
        ),
        f"{id_field}, {_SEEDED_ITEM_SCHEMA}, starts array<long>, ends array<long>",
    )
    regions = staging.stage_table(
        regions.withColumn("region", F.monotonically_increasing_id()), "regions"
    )

    shift = F.col("at") - F.col("item_at")
    alignments = (
        regions.select("region", F.inline("seeds"))
        .join(staging.hint_by_size(item_seeds, n_seeds), "seed")
        .groupBy("region", "item")
        .agg(
            F.sort_array(F.collect_set(shift)).alias("shifts"),
            F.greatest(F.min(shift), F.lit(0)).alias("first"),
            F.max(shift + F.col("length")).alias("beyond"),
        )
    )
    # These slices run in the join's codegen stage. Adding a higher-order function would copy entire regions.
    slice_exprs = {
        name: F.expr(f"slice({name}, first + 1, beyond - first)")
        for name in ("words", "starts", "ends")
    }
    excerpts = staging.join_large(
        alignments, regions.drop("seeds"), ["region"]
    ).withColumns(slice_exprs)
    item_texts = items.select("item", "item_id", F.col("words").alias("item_text"))
    candidates = excerpts.join(
        staging.hint_by_size(item_texts, metrics["rows"] + n_seeds), "item"
    )
    fields = [
        id_field,
        _field_ddl(items, "item_id"),
        *(f"{name} long" for name in _OVERLAP_COLUMNS),
    ]
    return candidates.mapInArrow(
        functools.partial(_verify_candidates, min_words, min_share), ", ".join(fields)
    )


def mark_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps`` and the longest overlap's columns for each row."""
    longest = F.max(F.struct("matched_words", "item_id", "start", "end")).alias(
        "longest"
    )
    overlap_stats = (
        find_overlaps(documents, benchmark)
        .groupBy("doc_id")
        .agg(F.count("end").alias("n"), longest)
    )
    return staging.attach(documents.select("doc_id"), overlap_stats, ["doc_id"]).select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_overlaps"),
        "longest.*",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows whose text overlaps the benchmark, keeping all columns. Ids need not be unique."""
    keyed = documents.select(
        F.xxhash64("doc_id", "text").alias("doc_id"), F.struct("*").alias("row")
    )
    overlaps = find_overlaps(keyed.select("doc_id", "row.text"), benchmark)
    return exclude_ids(keyed, overlaps.select("doc_id").distinct()).select("row.*")


def _field_ddl(df: DataFrame, name: str) -> str:
    return f"{name} {df.schema[name].dataType.simpleString()}"


def _extract_seeds(
    words: Words, bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds that fit within one text and pass the filter, with their sorted start positions."""
    all_seeds, all_positions = [], []
    for mask in SEED_MASKS:
        seeds = window_hashes(
            words.hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
        )
        positions = (
            np.arange(len(seeds))
            if bloom_filter is None
            else _probe_bloom_filter(seeds, bloom_filter)
        )
        positions = positions[
            positions + len(mask)
            <= words.bounds[np.searchsorted(words.bounds, positions, "right")]
        ]
        all_seeds.append(seeds[positions].view(np.int64))
        all_positions.append(positions)
    order = np.argsort(np.concatenate(all_positions), kind="stable")
    return np.concatenate(all_seeds)[order], np.concatenate(all_positions)[order]


def _build_seed_lists(
    seeds: np.ndarray, positions: np.ndarray, region_starts: np.ndarray
) -> pa.ListArray:
    """Group seeds into one list per region, with positions relative to the region start."""
    bounds = np.append(np.searchsorted(positions, region_starts), len(positions))
    fields = [seeds, positions - np.repeat(region_starts, np.diff(bounds))]
    return ragged.to_lists(pa.StructArray.from_arrays(fields, ["seed", "at"]), bounds)


def _build_seeded_items(texts: pa.Array) -> pa.StructArray:
    words = split_at_punctuation(texts)
    hashes = ragged.to_lists(words.hashes.view(np.int64), words.bounds)
    return pa.StructArray.from_arrays(
        [hashes, _build_seed_lists(*_extract_seeds(words), words.bounds[:-1])],
        ["words", "seeds"],
    )


def _build_bloom_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    index_bits = min(max(n_seeds.bit_length(), 10), _MAX_FILTER_INDEX_BITS)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    index = F.shiftrightunsigned("seed", 64 - index_bits).alias("index")
    blocks = item_seeds.groupBy(index).agg(F.bit_or(bits).alias("bits")).toArrow()
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[blocks["index"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    blocks = bloom_filter[
        (seeds >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    positions = np.flatnonzero(blocks >> (seeds & 63) & 1)
    for shift in _BIT_SHIFTS[1:]:
        positions = positions[
            blocks[positions] >> (seeds[positions] >> shift & 63) & 1 == 1
        ]
    return positions


def _find_candidate_regions(
    bloom_filter: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the text regions around seeds that pass the Bloom filter, merging overlapping regions."""
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            words = split_at_punctuation(batch["text"][chunk])
            seeds, positions = _extract_seeds(words, bloom_filter)
            text_idx = np.searchsorted(words.bounds, positions, "right") - 1
            low = np.maximum(positions - _REGION_MARGIN_WORDS, words.bounds[text_idx])
            high = np.minimum(
                positions + max(map(len, SEED_MASKS)) + _REGION_MARGIN_WORDS,
                words.bounds[text_idx + 1],
            )
            is_region_start = low >= np.append(0, high)[:-1]
            region_starts = low[is_region_start]
            lengths = high[np.roll(is_region_start, -1)] - low[is_region_start]

            word_idx = ragged.concat_ranges(region_starts, lengths)
            bounds = ragged.lengths_to_bounds(lengths)
            starts, ends = words.spans(word_idx)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(text_idx[is_region_start]),
                    "words": ragged.to_lists(
                        words.hashes[word_idx].view(np.int64), bounds
                    ),
                    "seeds": _build_seed_lists(seeds, positions, region_starts),
                    "starts": ragged.to_lists(starts, bounds),
                    "ends": ragged.to_lists(ends, bounds),
                }
            )


def _find_best_alignment(
    region: np.ndarray, item: np.ndarray, shift: int
) -> tuple[int, int, int]:
    """Return the match count, start and length of the top-scoring segment with the item aligned at ``shift``."""
    low = max(shift, 0)
    high = min(shift + len(item), len(region))
    is_match = region[low:high] == item[low - shift : high - shift]
    prefix_sums = ragged.lengths_to_bounds(np.where(is_match, 1, -1))
    end = int(np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums)))
    # Extend the overlap at both ends where matches and substitutions cancel out.
    start = int(np.argmin(prefix_sums[: end + 1]))
    extension = prefix_sums[
        end : end
        + np.argmax(np.append(prefix_sums[end:], -np.inf) <= prefix_sums[start])
    ]
    end += int(np.flatnonzero(extension == prefix_sums[end]).max(initial=0))
    return int(is_match[start:end].sum()), low + start, end - start


def _verify_candidates(
    min_words: int, min_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (starts, bounds), (ends, _) = ragged.from_lists(
            batch["starts"]
        ), ragged.from_lists(batch["ends"])
        (words, _), (items, item_bounds) = ragged.from_lists(
            batch["words"]
        ), ragged.from_lists(batch["item_text"])
        overlaps = []
        for row, (shifts, slice_start) in enumerate(
            zip(batch["shifts"].to_pylist(), batch["first"].to_pylist())
        ):
            region, item = (
                words[bounds[row] : bounds[row + 1]],
                items[item_bounds[row] : item_bounds[row + 1]],
            )
            segments = (
                _find_best_alignment(region, item, shift - slice_start)
                for shift in shifts
            )
            n_matches, start, length = max(segments, key=lambda segment: segment[0])
            if n_matches >= min(min_words, math.ceil(min_share * len(item) - 1e-9)):
                start += bounds[row]
                overlaps.append(
                    (
                        row,
                        starts[start],
                        ends[start + length - 1],
                        n_matches,
                        length,
                        len(item),
                    )
                )
        rows, *overlap_columns = (
            np.array(overlaps, np.int64).reshape(-1, 1 + len(_OVERLAP_COLUMNS)).T
        )
        ids = batch.select(["doc_id", "item_id"]).take(rows)
        yield pa.record_batch(
            [*ids.columns, *overlap_columns], [*ids.column_names, *_OVERLAP_COLUMNS]
        )
