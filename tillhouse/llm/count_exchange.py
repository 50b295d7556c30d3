"""Aggregate key counts across blocks and return to each block the global counts of its keys.

Each block pre-aggregates its keys and sends one packed request row to each shard that owns some of
them. The shard sums the counts and responds only for keys that occur more than once.

There are as many shards as blocks, so with millions of blocks each row would hold a single key, and a
hot key would send millions of entries to one shard. To avoid this, ``n`` blocks and shards are grouped
into *spans* of size ``sqrt(n)``. A *relay* between each block span and each shard span partially
aggregates the requests and routes the responses back. Each relay holds about one block's worth of
data, rows stay densely packed, and a shard receives each key at most once per span.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    offsets_to_row_indices,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from tillhouse.llm.tasks import map_groups

PACKED_COUNTS_SCHEMA = "shard int, block int, keys binary, counts binary"

CountLookup = Callable[[np.ndarray], np.ndarray]

_SHARD_SHIFT = np.uint64(32)


@dataclass(frozen=True)
class CountExchange:
    """Routes key counts between blocks and an equal number of ``shards``. A ``span`` of 1 disables relays.

    Keys within a shard are identified by only 32 bits, so collisions inflate about one count in ten
    thousand. Counts are never underestimated, are consistent across blocks, and do not depend on ``span``.
    """

    shards: int
    span: int

    @classmethod
    def between(cls, num_blocks: int, max_rows_per_block: int) -> "CountExchange":
        """Create an exchange that uses relays only if direct routing would exceed ``max_rows_per_block``."""
        return cls(
            num_blocks,
            1 if num_blocks <= max_rows_per_block else isqrt(num_blocks - 1) + 1,
        )

    def questions(self, block_id: int, keys: np.ndarray) -> pa.Table:
        """Pre-aggregate a block's keys into request rows with ``PACKED_COUNTS_SCHEMA``."""
        addresses, counts = np.unique(self._addresses(keys), return_counts=True)
        return pa.table(
            _pack_counts(addresses, np.full(len(counts), block_id), counts, self.span)
        )

    def answers(self, questions: DataFrame, tasks: int) -> DataFrame:
        """Aggregate all requests and return the global counts of each block's repeated keys, in the same schema."""

        def aggregate_by_shard(requests: DataFrame) -> DataFrame:
            return map_groups(
                requests, "shard", _aggregate_counts, PACKED_COUNTS_SCHEMA, tasks=tasks
            )

        def group_by_relay(
            df: DataFrame, shard_span_expr: str, block_span_expr: str
        ) -> GroupedData:
            relay_id = F.expr(
                f"int(({shard_span_expr}) * {self.span} + {block_span_expr})"
            )
            return (
                df.withColumn("relay", relay_id)
                .repartitionById(tasks, "relay")
                .groupBy("relay")
            )

        if self.span == 1:
            return aggregate_by_shard(questions)
        relay_requests = group_by_relay(questions, "shard", f"block div {self.span}")
        partial_counts = relay_requests.applyInArrow(
            lambda requests: self._summed(requests), PACKED_COUNTS_SCHEMA
        )
        relay_responses = group_by_relay(
            aggregate_by_shard(partial_counts), f"shard div {self.span}", "block"
        )
        return relay_requests.cogroup(relay_responses).applyInArrow(
            lambda requests, responses: self._handed_back(requests, responses),
            PACKED_COUNTS_SCHEMA,
        )

    def count_of(self, responses: pa.Table) -> CountLookup:
        """Build a lookup from key to global count using one block's responses."""
        lookup_counts = _build_count_lookup(responses, self.span)
        return lambda keys: lookup_counts(self._addresses(keys))

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        """Replace the upper 32 bits of each key with its shard id."""
        return (keys >> _SHARD_SHIFT) * np.uint64(
            self.shards
        ) >> _SHARD_SHIFT << _SHARD_SHIFT | keys.astype(np.uint32)

    def _summed(self, questions: pa.Table) -> pa.Table:
        """Partially aggregate a relay's requests, treating its span of blocks as a single block."""
        addresses, block_ids, counts = _unpack_counts(
            _combine_chunks(questions), self.span
        )
        addresses, key_indices = np.unique(addresses, return_inverse=True)
        return pa.table(
            _pack_counts(
                addresses,
                np.full(len(addresses), block_ids[0] // self.span),
                np.bincount(key_indices, counts),
            )
        )

    def _handed_back(self, questions: pa.Table, responses: pa.Table) -> pa.Table:
        addresses, block_ids, _ = _unpack_counts(_combine_chunks(questions), self.span)
        return pa.table(
            _pack_repeated_counts(
                addresses,
                block_ids,
                _build_count_lookup(responses)(addresses),
                self.span,
            )
        )


def _aggregate_counts(questions: pa.RecordBatch) -> dict:
    addresses, block_ids, counts = _unpack_counts(questions)
    key_indices = pa.array(addresses).dictionary_encode().indices.to_numpy()
    return _pack_repeated_counts(
        addresses,
        block_ids,
        np.bincount(key_indices, counts).astype(np.int64)[key_indices],
    )


def _pack_repeated_counts(
    addresses: np.ndarray, block_ids: np.ndarray, totals: np.ndarray, span: int = 1
) -> dict:
    is_repeated = totals > 1
    return _pack_counts(
        addresses[is_repeated], block_ids[is_repeated], totals[is_repeated], span
    )


def _build_count_lookup(responses: pa.Table, span: int = 1) -> CountLookup:
    """Build a lookup from address to count. Addresses missing from ``responses`` default to 1."""
    addresses, _, counts = _unpack_counts(_combine_chunks(responses), span)
    addresses, counts = pa.array(addresses), np.append(counts, 1)
    return lambda query_addresses: counts[
        pc.index_in(query_addresses, addresses).fill_null(-1).to_numpy()
    ]


def _combine_chunks(table: pa.Table) -> dict[str, pa.Array]:
    return {name: table[name].combine_chunks() for name in table.column_names}


def _pack_counts(
    addresses: np.ndarray, block_ids: np.ndarray, counts: np.ndarray, span: int = 1
) -> dict:
    """Pack consecutive entries with the same shard span and block into one row.

    Single-shard rows omit the upper 32 bits of each address.
    """
    shards = (addresses >> _SHARD_SHIFT).astype(np.int64) // span
    offsets = run_offsets(shards << 32 | block_ids)
    return {
        "shard": shards[offsets[:-1]].astype(np.int32),
        "block": block_ids[offsets[:-1]].astype(np.int32),
        "keys": pack_binary(
            addresses.astype(np.uint32) if span == 1 else addresses, offsets
        ),
        "counts": pack_binary(
            np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32), offsets
        ),
    }


def _unpack_counts(packed, span: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, offsets = unpack_binary(packed["keys"], np.uint32 if span == 1 else np.uint64)
    row_indices = offsets_to_row_indices(offsets)
    addresses = (
        (packed["shard"].to_numpy().astype(np.uint64) << _SHARD_SHIFT)[row_indices]
        | keys
        if span == 1
        else keys
    )
    return (
        addresses,
        packed["block"].to_numpy()[row_indices],
        unpack_binary(packed["counts"], np.uint32)[0].astype(np.int64),
    )
