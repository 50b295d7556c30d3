"""A BM25 inverted index that finds all entries meeting a score threshold for a batch of queries."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import offsets_to_row_indices, run_offsets, run_start_mask
from tillhouse.llm.tables import store
from tillhouse.operators.joins import lookup_join

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_POSTINGS_PER_BLOCK = 8
_LOW_32_BITS_MASK = (1 << 32) - 1


def bm25_postings(occurrences: DataFrame, entry_cols: list[str]) -> DataFrame:
    """Aggregate ``term`` occurrences in short entries into one row per posting, with its ``impact``.

    The impact is the term's BM25 weight normalized by the entry's total weight. A query containing
    all terms of an entry therefore scores 1, and a single threshold works for entries of any length.
    """
    postings = occurrences.groupBy(*entry_cols, "term").count()
    entry_window = Window.partitionBy(*entry_cols)
    postings = store(
        postings.withColumn("length", F.sum("count").over(entry_window)), "postings"
    )
    num_entries, total_terms = postings.agg(
        F.count_distinct(*entry_cols), F.sum("count")
    ).first()
    idf = F.log1p((num_entries - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias(
        "rarity"
    )
    saturation = F.col("count") + K1 * (
        1 - B + B * F.col("length") * num_entries / (total_terms or 1)
    )
    weight = F.col("rarity") * F.col("count") * (K1 + 1) / saturation
    postings_with_idf = lookup_join(postings, postings.groupBy("term").agg(idf), "term")
    return postings_with_idf.select(
        *entry_cols, "term", (weight / F.sum(weight).over(entry_window)).alias("impact")
    )


@dataclass(frozen=True)
class InvertedIndex:
    """Postings sorted by term and entry, packed as ``term << 32 | entry``. Each posting list ends in a sentinel.

    For each posting, the index stores the maximum impact in the rest of its list, the maximum
    impact in its block, and the exclusive upper bound on that block's entry ids.
    """

    terms: np.ndarray
    end: int
    keys: np.ndarray
    impacts: np.ndarray
    rest_max: np.ndarray
    block_max: np.ndarray
    block_end: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> "InvertedIndex":
        """Build an index from postings. Search is fastest when shorter entries have lower ids."""
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        sentinel = int(entries.max()) + 1
        keys = np.append(
            term_ids << 32 | entries, np.arange(len(vocabulary)) << 32 | sentinel
        )
        order = np.argsort(keys)
        keys = keys[order]
        impacts = np.append(impacts, np.zeros(len(vocabulary)))[order]
        term_ids = keys >> 32
        entries = keys & _LOW_32_BITS_MASK
        # Impacts are at most 1, so offsetting successive lists by 2 resets the running maximum between lists.
        rest_max = (
            np.maximum.accumulate((impacts - 2 * term_ids)[::-1])[::-1] + 2 * term_ids
        )
        positions = np.arange(len(keys)) - run_offsets(term_ids)[term_ids]
        block_offsets = np.append(
            np.flatnonzero(
                (positions % _POSTINGS_PER_BLOCK == 0) | (entries == sentinel)
            ),
            len(keys),
        )
        block_ids = offsets_to_row_indices(block_offsets)
        block_max = np.maximum.reduceat(impacts, block_offsets[:-1])
        block_end = entries[block_offsets[1:] - 1] + 1
        return cls(
            vocabulary,
            sentinel,
            keys,
            impacts,
            rest_max,
            block_max[block_ids],
            block_end[block_ids],
        )

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 for out-of-vocabulary terms."""
        return pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> pa.Table:
        """Return every ``query`` and ``entry`` whose ``score`` meets the threshold, given the queries' term ids.

        Implements block-max WAND (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max
        Indexes", 2011) with a fixed threshold. Each query has one cursor per term's posting list, packed as
        ``query << 32 | rank`` so that one sort orders them all, and each step is vectorized across queries.
        """
        (entry_ids, postings_by_entry, rank, list_offsets), prune_threshold = (
            self._lookups,
            threshold - 1e-6,
        )
        cursors = np.sort(queries << 32 | rank[list_offsets[term_ids]])
        cursors = cursors[run_start_mask(cursors)]
        min_entries = np.zeros(queries.max(initial=0) + 1, np.int64)
        hits = [(min_entries[:0], min_entries[:0], np.zeros(0))]
        while len(cursors):
            posting = postings_by_entry[cursors & _LOW_32_BITS_MASK]
            offsets = run_offsets(cursors >> 32)
            # The pivot is the first entry where the cursors' cumulative upper bound reaches the threshold.
            upper_bounds = np.append(0, np.cumsum(self.rest_max[posting]))
            pivot_idx = (
                np.searchsorted(
                    upper_bounds, upper_bounds[offsets[:-1]] + prune_threshold
                )
                - 1
            )
            is_active = pivot_idx < offsets[1:]
            cursor_counts = np.diff(offsets)
            query = cursors[offsets[:-1][is_active]] >> 32
            pivot = np.maximum(
                entry_ids[posting[pivot_idx[is_active]]], min_entries[query]
            )
            posting = posting[np.repeat(is_active, cursor_counts)]
            cursor_counts = cursor_counts[is_active]
            query_idx = np.repeat(np.arange(len(query)), cursor_counts)
            entry = entry_ids[posting]

            lead_cursors = np.flatnonzero(entry <= pivot[query_idx])
            lead_query_idx = query_idx[lead_cursors]
            advanced = self._seek(posting[lead_cursors], pivot[lead_query_idx])
            posting[lead_cursors], lead_offsets = advanced, run_offsets(lead_query_idx)
            is_candidate = (
                np.add.reduceat(self.block_max[advanced], lead_offsets[:-1])
                >= prune_threshold
            )
            should_score = is_candidate[lead_query_idx] & (
                entry_ids[advanced] == pivot[lead_query_idx]
            )
            score = np.bincount(
                lead_query_idx[should_score],
                self.impacts[advanced[should_score]],
                len(query),
            )
            hits.append(
                tuple(
                    column[score >= threshold - 1e-9]
                    for column in (query, pivot, score)
                )
            )

            # If the block-max bound is too low, nothing can match before a block ends or the next cursor is reached.
            next_cursor = lead_cursors[lead_offsets[1:] - 1] + 1
            next_entry = np.where(
                next_cursor < np.cumsum(cursor_counts),
                entry.take(next_cursor, mode="clip"),
                self.end,
            )
            skip_to = np.minimum(
                np.minimum.reduceat(self.block_end[advanced], lead_offsets[:-1]),
                next_entry,
            )
            min_entries[query] = np.minimum(
                np.where(is_candidate, pivot + 1, skip_to), self.end
            )
            cursors = np.sort(
                (query[query_idx] << 32 | rank[posting])[entry_ids[posting] < self.end]
            )
        return pa.table(
            list(map(np.concatenate, zip(*hits))), ["query", "entry", "score"]
        )

    @cached_property
    def _lookups(self) -> tuple[np.ndarray, ...]:
        """Return each posting's entry id, the postings sorted by entry, their ranks, and the posting list offsets."""
        entry_ids = self.keys & _LOW_32_BITS_MASK
        postings_by_entry = np.argsort(entry_ids, kind="stable")
        return (
            entry_ids,
            postings_by_entry,
            np.argsort(postings_by_entry),
            run_offsets(self.keys >> 32),
        )

    def _seek(self, postings: np.ndarray, target_entries: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first posting at or after its target entry. Most need at most one step."""
        keys = self.keys[postings]
        target_keys = keys & ~_LOW_32_BITS_MASK | target_entries
        postings = postings + (keys < target_keys)
        lagging_idx = np.flatnonzero(self.keys[postings] < target_keys)
        postings[lagging_idx] = np.searchsorted(self.keys, target_keys[lagging_idx])
        return postings
