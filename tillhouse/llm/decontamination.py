"""Detect documents that leak benchmark items.

Benchmark questions are indexed with BM25, and every document passage is run as a query. Items that
score high enough on any passage are verified against the whole document, using the fraction of
question and answer word n-grams it contains. Matching ignores case, punctuation and spacing, and
treats each Han character as a word. The corpus is only scanned, never shuffled.
"""

from dataclasses import dataclass
from functools import cache
from math import ceil
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    unpack_binary,
)
from tillhouse.llm.bm25 import InvertedIndex, bm25_postings
from tillhouse.llm.tables import store
from tillhouse.llm.tasks import apply_text_udf, to_valid_utf8
from tillhouse.llm.words import (
    TokenizedTexts,
    to_arrow_strings,
    hash_ngrams,
    split_words,
)

_EVIDENCE_FIELDS = ("score", "question_overlap", "answer_overlap")
_LEAKS_TYPE = f"array<struct<item_id: long, {', '.join(f'{name}: double' for name in _EVIDENCE_FIELDS)}>>"
_PUNCTUATION_TO_SPACE = np.array(
    [32 if chr(byte) in punctuation else byte for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LeakRule:
    """Inclusive thresholds for deciding whether a document leaks a benchmark item.

    At least one passage must reach ``min_score``, as a fraction of the question's BM25 score against
    itself. The document must also contain ``min_overlap`` of the question's word n-grams, or half that
    fraction plus ``min_overlap`` of the answer's. An answer shorter than ``ngram`` words is treated as
    one n-gram. Questions shorter than ``ngram`` words are never flagged, as they could match by chance.

    Questions are indexed in parts of up to ``part_words`` words. Passages are twice as long and overlap
    by half, so a copied part always fits within a single passage.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    ngram: int = 4
    part_words: int = 48

    def holds(self, question_overlap: float, answer_overlap: float | None) -> bool:
        """Return whether the overlaps meet the leak thresholds."""
        answer_matches = (
            answer_overlap is not None and answer_overlap >= self.min_overlap
        )
        return question_overlap >= self.min_overlap / (2 if answer_matches else 1)


def split_question_answer(items: DataFrame, answer_fraction: float = 0.2) -> DataFrame:
    """Split ``text`` into a ``question`` and an ``answer`` made of the last ``answer_fraction`` of its words."""
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size("words") * (1 - answer_fraction)).cast("int")
    return items.select("item_id", words.alias("words")).select(
        "item_id",
        F.array_join(F.slice("words", 1, question_length), " ").alias("question"),
        F.array_join(F.slice("words", question_length + 1, F.size("words")), " ").alias(
            "answer"
        ),
    )


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Add a sorted ``leaks`` array with each leaked ``item_id``, its best ``score`` and both overlaps.

    ``items`` must have an integer ``item_id``, a ``question`` and an ``answer``. A missing answer gives
    a null answer overlap. Items are deduplicated, but ids need not be unique or non-null. ``leaks`` is
    empty for null or empty texts, and when there are no items. Texts are never truncated. All rows are
    preserved, including duplicates and rows with null ids. All columns are preserved, except that an
    existing ``leaks`` column is overwritten. Empty input returns an empty result.

    Items are broadcast in batches of about ``index_words`` words. Each batch after the first costs an
    extra pass that rewrites the documents. Batching does not affect the result.
    """
    items = items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    hashed_cols = (
        apply_text_udf(_hash_words, "array<long>", to_valid_utf8(name)).alias(name)
        for name in ("question", "answer")
    )
    items = store(
        items.select(
            F.monotonically_increasing_id().alias("item"), "item_id", *hashed_cols
        ),
        "items",
    )
    items = items.where(F.size("question") >= rule.ngram)
    num_batches = ceil(
        (items.agg(F.sum(F.size("question") + F.size("answer"))).first()[0] or 0)
        / index_words
    )
    words = items.select(
        "item",
        F.size("question").alias("size"),
        F.posexplode("question").alias("place", "term"),
    )
    part = F.floor(
        F.col("place") * F.ceil(F.col("size") / rule.part_words) / F.col("size")
    )
    postings = bm25_postings(words.withColumn("part", part), ["item", "part"])

    docs = docs.withColumn("leaks", F.array().cast(_LEAKS_TYPE))
    benchmark_bc = None
    for batch_id in range(num_batches):
        in_batch = F.pmod(F.xxhash64("item"), F.lit(num_batches)) == batch_id
        batch_items = items.where(in_batch).toArrow()
        if not batch_items.num_rows:
            continue
        if benchmark_bc:
            docs = store(docs, "leaks")
            benchmark_bc.destroy()
        benchmark_bc = docs.sparkSession.sparkContext.broadcast(
            _Benchmark.of(batch_items, postings.where(in_batch).toArrow(), rule)
        )
        docs = docs.withColumn(
            "leaks", F.sort_array(F.concat("leaks", _detect_leaks(benchmark_bc)))
        )
    return docs


def drop_leaking_documents(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns."""
    annotated_docs = with_leaks(
        docs.select("text", F.struct("*").alias("row")), items, rule
    )
    return annotated_docs.where(F.size("leaks") == 0).select("row.*")


def _detect_leaks(benchmark_bc: Broadcast) -> Column:
    return apply_text_udf(
        lambda texts: benchmark_bc.value.leaks(texts), _LEAKS_TYPE, to_valid_utf8()
    )


@dataclass(frozen=True)
class _Benchmark:
    items: pa.Table
    item_of_entry: np.ndarray
    index: InvertedIndex
    rule: LeakRule

    @classmethod
    def of(cls, items: pa.Table, postings: pa.Table, rule: LeakRule) -> "_Benchmark":
        item_indices = (
            pc.index_in(postings["item"], items["item"].combine_chunks())
            .to_numpy()
            .astype(np.int64)
        )
        keys = item_indices << 32 | postings["part"].to_numpy()
        part_keys, part_indices, part_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        size_order = np.argsort(part_sizes, kind="stable")
        entries = np.argsort(size_order)[part_indices]
        index = InvertedIndex.build(
            postings["term"].to_numpy(), entries, postings["impact"].to_numpy()
        )
        return cls(items.combine_chunks(), part_keys[size_order] >> 32, index, rule)

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = _split_normalized_words(texts)
        hashes = words.hashes().view(np.int64)

        @cache
        def get_sorted_ngrams(doc: int, width: int) -> np.ndarray:
            return np.sort(
                hash_ngrams(
                    hashes[words.codes[words.offsets[doc] : words.offsets[doc + 1]]],
                    width,
                )
            )

        def compute_overlap(item_words: np.ndarray, doc: int) -> float | None:
            if not len(item_words):
                return None
            width = min(self.rule.ngram, len(item_words))
            item_ngrams = hash_ngrams(item_words, width)
            doc_ngrams = get_sorted_ngrams(doc, width)
            return float(
                np.mean(
                    doc_ngrams.searchsorted(item_ngrams, "right")
                    > doc_ngrams.searchsorted(item_ngrams)
                )
            )

        leaks_by_doc = [[] for _ in range(len(texts))]
        for doc, item, score in zip(
            *self._retrieve(words, hashes).to_pydict().values()
        ):
            overlaps = [
                compute_overlap(self.items[name][item].values.to_numpy(), doc)
                for name in ("question", "answer")
            ]
            if self.rule.holds(*overlaps):
                leaks_by_doc[doc].append(
                    (self.items["item_id"][item].as_py(), round(score, 9), *overlaps)
                )
        return pa.array(
            leaks_by_doc,
            pa.list_(
                pa.struct(
                    {
                        "item_id": pa.int64(),
                        **dict.fromkeys(_EVIDENCE_FIELDS, pa.float64()),
                    }
                )
            ),
        )

    def _retrieve(self, words: TokenizedTexts, hashes: np.ndarray) -> pa.Table:
        """Return candidate (document, item) pairs that reach ``min_score``, with their best passage score."""
        terms = self.index.term_numbers(hashes)[words.codes]
        stride = self.rule.part_words
        positions = np.flatnonzero(terms >= 0)
        doc = offsets_to_row_indices(words.offsets)[positions]
        terms = terms[positions]
        passage_counts = np.maximum(-(-np.diff(words.offsets) // stride) - 1, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        stride_index = (positions - words.offsets[doc]) // stride
        passage = passage_offsets[doc] + stride_index
        in_first_half = stride_index < passage_counts[doc]
        in_second_half = stride_index > 0
        queries = np.append(passage[in_first_half], passage[in_second_half] - 1)
        hits = self.index.search(
            queries,
            np.append(terms[in_first_half], terms[in_second_half]),
            self.rule.min_score,
        )
        doc = offsets_to_row_indices(passage_offsets)[hits["query"].to_numpy()]
        item = self.item_of_entry[hits["entry"].to_numpy()]
        grouped_hits = pa.table(
            {"doc": doc, "item": item, "score": hits["score"]}
        ).group_by(["doc", "item"], use_threads=False)
        return grouped_hits.aggregate([("score", "max")]).select(
            ["doc", "item", "score_max"]
        )


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = unpack_binary(texts)
    normalized = pc.utf8_lower(
        to_arrow_strings(pack_binary(_PUNCTUATION_TO_SPACE.take(data), offsets))
    )
    return split_words(
        pc.replace_substring_regex(normalized, r"(\p{Han})|[^\pL\pN\pM\s]", r" \1 ")
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = _split_normalized_words(texts)
    return to_list_array(words.hashes().view(np.int64)[words.codes], words.offsets)
