"""Corpus-wide frequency lookups for the keys of each document.

A key is a 64-bit hash of part of a text, and a corpus has roughly as many keys as words. A row-level
join would shuffle many times the size of the corpus. Instead, texts are hash-partitioned into
blocks of a few megabytes, which exchange their counts in packed rows (see ``count_exchange``). The
texts themselves are shuffled once.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.count_exchange import (
    PACKED_COUNTS_SCHEMA,
    CountExchange,
    CountLookup,
)
from tillhouse.llm.tables import store
from tillhouse.llm.tasks import ship_library, text_bytes
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.keyed import first_per_key
from tillhouse.session import get_shuffle_partitions

BLOCK_BYTES_SETTING = "spark.tillhouse.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20

_BLOCKS_PER_TASK = 32
_MIN_TASK_BYTES = 64 << 10
_ROW_BYTES = 32
# Minimum bytes of a block's text that a packed row of counts must cover to justify its overhead.
_TEXT_BYTES_PER_ROW = 128


@dataclass(frozen=True)
class Blocks:
    """A corpus partitioned into ``count`` blocks, with one canonical document per set of exact duplicates.

    ``members`` has one row per document: ``doc_id``, ``version``, ``n_bytes``, ``copies`` (the
    number of documents with the same text) and ``original`` (their smallest id). Rows with a null id
    are dropped. Rows that share an id are deduplicated, keeping the smallest ``text_checksum()``.
    """

    texts: DataFrame
    members: DataFrame
    count: int
    tasks: int
    exchange: CountExchange

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Find the exact duplicates in ``docs`` and choose the number of blocks."""
        spark = docs.sparkSession
        texts = docs.select(
            F.col("doc_id").cast("long"), text_bytes().alias("text")
        ).dropna()
        metadata_cols = [
            text_checksum().alias("version"),
            F.length("text").cast("long").alias("n_bytes"),
        ]
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        digests = store(texts.select("doc_id", *metadata_cols, digest), "digests")
        if not digests.groupBy("doc_id").count().where("count > 1").isEmpty():
            texts = first_per_key(texts, ["doc_id"], [text_checksum()])
            digests = first_per_key(digests, ["doc_id"], ["version"])
        canonical_docs = digests.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("copies")
        )
        members = store(
            lookup_join(digests, canonical_docs, "digest").drop("digest"), "copies"
        )
        total_bytes = members.agg(F.sum(F.col("n_bytes") + _ROW_BYTES)).first()[0] or 1
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
        # Give every task the same number of blocks, capped even if there are few shuffle partitions.
        min_blocks = ceil(total_bytes / block_bytes)
        num_tasks = max(
            min(get_shuffle_partitions(spark), ceil(total_bytes / _MIN_TASK_BYTES)),
            ceil(min_blocks / _BLOCKS_PER_TASK),
        )
        num_blocks = num_tasks * ceil(min_blocks / num_tasks)
        return cls(
            texts,
            members,
            num_blocks,
            num_tasks,
            CountExchange.between(num_blocks, block_bytes // _TEXT_BYTES_PER_ROW),
        )

    def map_with_counts(
        self,
        extract_keys: Callable[[pa.Array], np.ndarray],
        func: Callable[[np.ndarray, pa.Array, CountLookup], dict],
        schema: str,
    ) -> DataFrame:
        """Call ``func(doc_ids, texts, count_lookup)`` on the distinct texts of each block.

        ``count_lookup(keys)`` returns how often ``extract_keys`` emits each key across all distinct texts.
        Counts are consistent across blocks, but in rare cases may be overestimates (see ``CountExchange``).
        """
        ship_library(self.texts.sparkSession)
        exchange = self.exchange

        def build_requests(group_key, texts, side_input):
            return exchange.questions(
                group_key[0].as_py(),
                extract_keys(_deduplicate_block(texts, side_input)[1]),
            )

        def process_block(texts, side_input):
            count_lookup = exchange.count_of(
                side_input.filter(pc.is_valid(side_input["shard"]))
            )
            return pa.table(func(*_deduplicate_block(texts, side_input), count_lookup))

        def group_by_block(df: DataFrame) -> GroupedData:
            return df.repartitionById(self.tasks, "block").groupBy("block")

        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).cast("int")
        grouped_texts = group_by_block(self.texts.withColumn("block", block_id))
        duplicates = self.members.where("doc_id != original").select(
            block_id.alias("block"), "doc_id"
        )
        requests = grouped_texts.cogroup(group_by_block(duplicates)).applyInArrow(
            build_requests, PACKED_COUNTS_SCHEMA
        )
        responses = exchange.answers(requests, self.tasks)
        return grouped_texts.cogroup(
            group_by_block(union_all([responses, duplicates]))
        ).applyInArrow(process_block, schema)


def text_checksum() -> Column:
    """Return the CRC-32 of the text, used as a tiebreaker between rows that share an id."""
    return F.crc32(text_bytes())


def _deduplicate_block(
    docs: pa.Table, side_input: pa.Table
) -> tuple[np.ndarray, pa.Array]:
    """Return a block's document ids and texts, excluding the duplicates listed in ``side_input``."""
    docs = docs.filter(
        pc.invert(pc.is_in(docs["doc_id"], side_input["doc_id"].combine_chunks()))
    ).sort_by("doc_id")
    return docs["doc_id"].to_numpy(), docs["text"].combine_chunks()
