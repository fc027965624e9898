"""Shingling, MinHash signatures, and executor-side screening and verification of near-duplicate pairs."""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from fieldaudit.llm import ragged
from fieldaudit.llm.words import Words, splitmix64, split_at_whitespace, window_hashes

# An LSH band is four 16-bit MinHash values, so it packs into one long that serves as the bucket key.
_HASHES_PER_BAND = 4
_HASHES_PER_BATCH = 32
_PAIRS_PER_BATCH = 1 << 16

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature array<long>"


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Non-empty texts under ``width`` words get one."""
    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(lengths))
    padded = np.zeros(len(words.hashes) + (width - 1) * len(lengths), np.uint64)
    padded[ragged.concat_ranges(starts, lengths)] = words.hashes
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes(padded, range(width))[
        ragged.concat_ranges(starts, counts)
    ].view(np.int64)
    return ragged.distinct(shingles, ragged.lengths_to_bounds(counts))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``percent``. A pair with similarity s collides in none of the LSH ``bands`` with probability
    ``(1 - s ** 4) ** bands``, about 5e-6 at the default threshold. A candidate pair is pruned without
    verification only when its posterior probability of meeting the threshold is below ``miss_probability``.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    miss_probability: float = 1e-6
    seed: int = 0

    def sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the shingle set of each text."""
        return ragged.to_lists(
            *shingle_sets(split_at_whitespace(texts), self.shingle_words)
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's size, 128-bit fingerprint and MinHash signature (one long per band)."""
        shingles, bounds = shingle_sets(split_at_whitespace(texts), self.shingle_words)
        sizes = np.diff(bounds)
        hashes64 = shingles.view(np.uint64)
        fingerprints = np.column_stack(
            [
                ragged.sum_sequences(hashes64, bounds),
                ragged.sum_sequences(splitmix64(hashes64), bounds),
            ]
        )

        n_hashes = self.bands * _HASHES_PER_BAND
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=n_hashes, dtype=np.uint32
            )
            | 1
        )
        hashes32 = hashes64.astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        minhashes = np.zeros((len(texts), n_hashes), np.uint16)
        minhashes[non_empty] = np.array(
            [np.minimum.reduceat(hashes32 * f, bounds[non_empty]) for f in factors]
        ).T

        row_bounds = np.arange(len(texts) + 1)
        signatures = ragged.to_lists(
            minhashes.view(np.int64).ravel(), row_bounds * self.bands
        )
        fields = [
            sizes,
            ragged.to_bytes(fingerprints.ravel(), row_bounds * 2),
            signatures,
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "fingerprint", "signature"]
        )

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches among ``n_compared`` hashes for a pair to stay a candidate.

        Under a uniform prior, the posterior similarity after m matches is Beta(m + 1, n_compared - m + 1)
        (Satuluri and Parthasarathy, 2012). Its mass above the threshold is a binomial CDF evaluated at m.
        """
        threshold = self.percent / 100
        trials = n_compared + 1
        pmf = (
            math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
            for m in range(trials)
        )
        return min(
            sum(mass < self.miss_probability for mass in itertools.accumulate(pmf)),
            n_compared,
        )

    def screen(self, tile_rows: pa.Table) -> pa.Table:
        """Compare signatures within each tile and return the remaining candidates with their ``partners``.

        Within a tile, side 0 is compared with itself and side 1 with side 2. Pairs in the same component are
        skipped, and pairs that collide in a band earlier than the tile's are handled by that band.
        """
        tile_rows = tile_rows.sort_by([("tile", "ascending"), ("side", "ascending")])
        tile, side, band, size, component, doc_id = (
            tile_rows[name].to_numpy()
            for name in ("tile", "side", "band", "n_shingles", "component", "doc_id")
        )
        bands = ragged.from_lists(tile_rows["signature"])[0].reshape(-1, self.bands)
        tile_start = np.searchsorted(tile, tile)
        tile_end = np.searchsorted(tile, tile, "right")
        side_one_cumsum = ragged.lengths_to_bounds(side == 1)
        side_two_start = (
            tile_start + side_one_cumsum[tile_end] - side_one_cumsum[tile_start]
        )
        first_partner = np.choose(
            side, [np.arange(len(tile)) + 1, side_two_start, tile_end]
        )
        n_partners = tile_end - first_partner

        candidate_pairs = []
        for chunk in ragged.iter_chunks(
            ragged.lengths_to_bounds(n_partners), _PAIRS_PER_BATCH
        ):
            left = np.repeat(np.arange(chunk.start, chunk.stop), n_partners[chunk])
            pairs = np.array(
                [left, ragged.concat_ranges(first_partner[chunk], n_partners[chunk])]
            )
            passes_size_filter = 100 * size[pairs].min(axis=0) >= self.percent * size[
                pairs
            ].max(axis=0)
            pairs = pairs[
                :, passes_size_filter & (component[pairs[0]] != component[pairs[1]])
            ]
            pairs = self._survivors(bands.view(np.uint16), pairs)
            first_shared_band = (bands[pairs[0]] == bands[pairs[1]]).argmax(axis=1)
            candidate_pairs.append(pairs[:, first_shared_band >= band[pairs[0]]])

        left, right = np.hstack(candidate_pairs)
        paired_rows = np.union1d(left, right)
        ids, first_idx = np.unique(doc_id[paired_rows], return_index=True)
        order = np.argsort(doc_id[left])
        bounds = np.append(np.searchsorted(doc_id[left[order]], ids), len(left))
        candidates = tile_rows.select(["shard", "doc_id", "component"]).take(
            paired_rows[first_idx]
        )
        return candidates.append_column(
            "partners", ragged.to_lists(doc_id[right[order]], bounds)
        )

    def verify(self, candidates: pa.Table) -> pa.Table:
        """Check exact Jaccard similarity and return enough component edges to connect all near-duplicates."""
        candidates = candidates.sort_by("doc_id")
        doc_id = candidates["doc_id"].to_numpy()
        component = candidates["component"].to_numpy().copy()
        shingles, bounds = ragged.from_lists(candidates["shingles"])
        partner_ids, partner_bounds = ragged.from_lists(candidates["partners"])
        (codes, unique_shingles), sizes = pd.factorize(shingles), np.diff(bounds)
        last_seen_row = np.full(len(unique_shingles), -1, np.int32)

        edges = []
        for row in np.flatnonzero(np.diff(partner_bounds)):
            lookup_ids = partner_ids[partner_bounds[row] : partner_bounds[row + 1]]
            starts = np.searchsorted(doc_id, lookup_ids)
            ends = np.searchsorted(doc_id, lookup_ids, "right")
            partner_rows = ragged.concat_ranges(starts, ends - starts)
            partner_rows = partner_rows[component[partner_rows] != component[row]]
            last_seen_row[codes[bounds[row] : bounds[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    codes[
                        ragged.concat_ranges(bounds[partner_rows], sizes[partner_rows])
                    ]
                ]
                == row
            )
            n_shared = ragged.sum_sequences(
                is_shared, ragged.lengths_to_bounds(sizes[partner_rows])
            )
            is_near_duplicate = 100 * n_shared >= self.percent * (
                sizes[row] + sizes[partner_rows] - n_shared
            )
            for partner_component in np.unique(
                component[partner_rows[is_near_duplicate]]
            ):
                edges.append((component[row], partner_component))
                component[component == partner_component] = component[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"]
        )

    def _survivors(self, minhashes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Compare hashes in batches, pruning pairs unlikely to meet the threshold after each batch."""
        matches = np.zeros(pairs.shape[1], np.int64)
        for start in range(0, minhashes.shape[1], _HASHES_PER_BATCH):
            batch = minhashes[:, start : start + _HASHES_PER_BATCH]
            matches += (batch[pairs[0]] == batch[pairs[1]]).sum(axis=1)
            is_candidate = matches >= self.fewest_matches(start + batch.shape[1])
            pairs = pairs[:, is_candidate]
            matches = matches[is_candidate]
        return pairs
