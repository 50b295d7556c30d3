"""Score texts with a log-bilinear language model trained on the full corpus.

Each text is tokenized into ASCII-lowercased words plus an end token. The network (see
``log_bilinear``) uses a fixed-size symbol vocabulary: the end token, the most frequent words, and
prefix classes for all other words. A word's probability is its symbol's probability in context times
the word's fraction of that symbol's count, using add-one smoothing with one extra count for unseen
words. Probabilities therefore sum to 1 over the full vocabulary, which stays in a DataFrame and can
be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, lengths_to_offsets, row_sums
from tillhouse.llm.log_bilinear import END_SYMBOL, LogBilinear, Trainer
from tillhouse.llm.tables import store
from tillhouse.llm.tasks import map_batches, map_texts, slice_batches, text_bytes
from tillhouse.llm.words import TokenizedTexts, split_words

_CLASS_BYTES = 3
_MAX_SHARED_WORD_LENGTH = 64
# Use large slices, since each slice costs one row or hash table entry per distinct word.
_COUNT_SLICE_BYTES = 8 << 20
_SCORE_SLICE_BYTES = 4 << 20
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_symbols double, rare_words array<binary>"


@dataclass(frozen=True)
class SymbolVocabulary:
    """Symbols in id order: the end token, frequent ``words``, prefix classes (``starts``), and a fallback class."""

    words: pa.Array
    starts: pa.Array

    def of_texts(self, tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol id of each token and the offsets of each text."""
        word_indices = pc.index_in(tokenized.vocabulary, self.words)
        prefix_indices = pc.index_in(
            pc.binary_slice(tokenized.vocabulary, 0, _CLASS_BYTES), self.starts
        )
        symbol_ids = (
            1
            + pc.coalesce(
                word_indices,
                pc.add(prefix_indices.fill_null(len(self.starts)), len(self.words)),
            ).to_numpy()
        )
        tokens = np.insert(
            symbol_ids.astype(np.int32)[tokenized.codes],
            tokenized.offsets[1:],
            END_SYMBOL,
        )
        return tokens, tokenized.offsets + np.arange(len(tokenized.offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A class-based log-bilinear language model.

    ``counts`` holds the ``count`` of each training ``word``; the end token is stored as the empty word.
    ``masses`` holds the sum of the smoothed word counts for each symbol.
    """

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    symbols: SymbolVocabulary
    masses: np.ndarray
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        own_words: int = 96,
        classes: int = 286,
        context: int = 4,
        dimensions: int = 16,
        learning_rates: tuple[float, ...] = (0.02, 0.01, 0.003),
    ) -> "LanguageModel":
        """Count all tokens in the corpus and train for one epoch.

        Texts are hashed into shards, one training step per entry in ``learning_rates``. In each step,
        every task trains a local copy of the network and the weights are then averaged, so scores
        depend slightly on input partitioning. A null text contributes only an end token, and
        duplicate rows are counted each time. Frequency ties are broken by the words' byte order.
        """
        texts = docs.select(text_bytes().alias("text"))
        counts = map_texts(
            texts, _count_words, "word binary, count long", _COUNT_SLICE_BYTES
        )
        counts = store(
            counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
        )
        is_end = F.length("word") == 0
        totals = counts.agg(
            F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count") + 1))
        ).first()
        n_tokens, n_distinct, end_mass = (total or 0 for total in totals)

        def collect_most_frequent(df: DataFrame, limit: int) -> pa.Table:
            return (
                df.orderBy(F.desc("mass"), "word")
                .limit(limit)
                .toArrow()
                .combine_chunks()
            )

        words = counts.where(~is_end).select("word", (F.col("count") + 1).alias("mass"))
        top_words = collect_most_frequent(
            words.where(F.length("word") <= _MAX_SHARED_WORD_LENGTH), own_words
        )
        other_words = words.where(~F.col("word").isin(top_words["word"].to_pylist()))
        prefixes = other_words.groupBy(
            F.substring("word", 1, _CLASS_BYTES).alias("word")
        )
        prefixes = collect_most_frequent(
            prefixes.agg(F.sum("mass").alias("mass")), classes
        )
        top_word_masses = top_words["mass"].to_numpy()
        class_masses = prefixes["mass"].to_numpy()
        fallback_mass = (
            n_tokens
            + n_distinct
            - end_mass
            - top_word_masses.sum()
            - class_masses.sum()
        )
        masses = np.concatenate(
            [[max(end_mass, 1)], top_word_masses, class_masses + 1, [fallback_mass + 1]]
        )
        symbols = SymbolVocabulary(
            *(
                table["word"].combine_chunks().cast(pa.binary())
                for table in (top_words, prefixes)
            )
        )

        network = LogBilinear.initial(masses / masses.sum(), context, dimensions)
        for step, learning_rate in enumerate(learning_rates):
            shard = texts.where(
                F.pmod(F.xxhash64("text"), F.lit(len(learning_rates))) == step
            )
            network = _train(network, symbols, shard, learning_rate, step)
        return cls(counts, n_tokens, n_distinct, symbols, masses, network)

    def score(self, docs: DataFrame, max_broadcast_words: int = 1 << 18) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the log10 probability of the full text under this model, and ``base_score`` under
        a unigram model with add-one smoothing. ``n_known`` counts the tokens seen in training. A null
        or empty text is a single end token. Null ids and duplicate rows are preserved. If the training
        set was empty, ``n_known`` and ``base_score`` are 0. Texts are never truncated. Only ``doc_id``
        and ``text`` are read, and empty input produces an empty result.

        Counts for up to ``max_broadcast_words`` frequent words are broadcast, and the rest are looked
        up with a join. Only very long words or words that were rare in training can skew that join,
        in which case Spark splits the skewed partition. The broadcast limit does not affect results.
        """
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            self._common_words(max_broadcast_words)
        )
        symbols = self.symbols
        network = self.network
        log_masses = np.log10(self.masses)

        def score_slice(batch: pa.RecordBatch) -> dict:
            words = split_words(batch["text"])
            tokens, offsets = symbols.of_texts(words)
            log_prob_per_count = (
                network.log_probabilities(network.examples(tokens, offsets)) / log(10)
                - log_masses[tokens]
            )
            vocab_with_end = pa.concat_arrays([words.vocabulary, pa.array([b""])])
            vocab_counts = broadcast_counts.value["count"].take(
                pc.index_in(
                    vocab_with_end, broadcast_counts.value["word"].cast(pa.binary())
                )
            )
            vocab_counts = vocab_counts.fill_null(0).to_numpy()
            is_common = vocab_counts[words.codes] > 0
            end_count = vocab_counts[-1]
            rare_words = words.vocabulary.take(words.codes[~is_common])
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": row_sums(is_common, words.offsets) + (end_count > 0),
                "log_counts": row_sums(
                    np.log10(vocab_counts + 1)[words.codes], words.offsets
                )
                + log10(end_count + 1),
                "log_symbols": row_sums(log_prob_per_count, offsets),
                "rare_words": to_list_array(
                    rare_words, lengths_to_offsets(row_sums(~is_common, words.offsets))
                ),
            }

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        partial_scores = map_texts(
            texts, score_slice, _PARTIAL_SCORES_SCHEMA, _SCORE_SLICE_BYTES
        )
        partial_scores = store(
            partial_scores.withColumn("row", F.monotonically_increasing_id()),
            "partial-scores",
        )
        rare_counts = partial_scores.select(
            "row", F.explode("rare_words").alias("word")
        ).join(self.counts, "word")
        rare_counts = rare_counts.groupBy("row").agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("logs"),
        )
        log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
        return partial_scores.join(rare_counts, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            (
                log_counts
                - F.col("n_tokens")
                * log10(self.train_tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
            (log_counts + F.col("log_symbols")).alias("score"),
        )

    def _common_words(self, limit: int) -> pa.Table:
        """Collect counts for the end token and the short words in the top log2 count buckets that fit ``limit``."""
        is_short = F.length("word") <= _MAX_SHARED_WORD_LENGTH
        bucket = F.floor(F.log2("count"))
        bucket_sizes = sorted(
            self.counts.where(is_short).groupBy(bucket).count().collect(), reverse=True
        )
        top_buckets = [
            row[0]
            for row, total in zip(
                bucket_sizes, accumulate(row[1] for row in bucket_sizes)
            )
            if total <= limit
        ]
        is_common = (is_short & bucket.isin(top_buckets)) | (F.length("word") == 0)
        return self.counts.where(is_common).toArrow().combine_chunks()


def _count_words(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    counts = np.append(np.bincount(words.codes), batch.num_rows)
    return {
        "word": pa.concat_arrays([words.vocabulary, pa.array([b""])]),
        "count": counts,
    }


def _train(
    network: LogBilinear,
    symbols: SymbolVocabulary,
    texts: DataFrame,
    learning_rate: float,
    step: int,
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = replace(network, weights=network.weights.copy())
        n_examples = 0
        trainer = Trainer(
            local_model, learning_rate, seed=(step, TaskContext.get().partitionId())
        )
        for batch in slice_batches(batches):
            examples = local_model.examples(
                *symbols.of_texts(split_words(batch["text"]))
            )
            trainer.learn(examples)
            n_examples += len(examples)
        if n_examples:
            indices = np.arange(len(local_model.weights))
            yield pa.record_batch(
                {
                    "place": indices,
                    "value": local_model.weights,
                    "seen": np.full(len(indices), n_examples),
                }
            )

    partition_weights = map_batches(
        texts, train_partition, "place long, value float, seen long"
    )
    mean_weights = (
        partition_weights.groupBy("place")
        .agg(F.expr("sum(double(value) * seen) / sum(seen) AS value"))
        .toArrow()
    )
    weights = network.weights.copy()
    weights[mean_weights["place"].to_numpy()] = mean_weights["value"].to_numpy()
    return replace(network, weights=weights)
