"""Predefined queries that run each operator with production settings on its table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import split_question_answer, with_leaks
from tillhouse.llm.embedding_dedup import find_embedding_groups
from tillhouse.llm.jaccard_join import find_near_duplicate_groups
from tillhouse.llm.language_model import LanguageModel
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import quality_scores
from tillhouse.llm.substring_dedup import with_repeats_removed
from tillhouse.llm.tables import read_table
from tillhouse.llm.tasks import text_bytes
from tillhouse.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)

CONTEXT_TOKENS = 1024


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component within its label, at cosine similarity >= 0.93."""
    return find_embedding_groups(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels to evaluate the classifier."""
    held_out = _in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return quality_scores(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and strongest match."""
    items = split_question_answer(read_table(spark, data_dir, "benchmark"))
    match_fields = ("question_overlap", "answer_overlap", "score", "item_id")
    best_match = F.array_max(
        F.transform(
            "leaks",
            lambda leak: F.struct(*(leak[name].alias(name) for name in match_fields)),
        )
    )
    flagged_df = with_leaks(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), items
    )
    return flagged_df.withColumn("clearest", best_match).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        *(f"clearest.{name}" for name in reversed(match_fields)),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit in the context window."""
    return prefix_token_counts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        tokens_in_prefix().alias("n_tokens"),
        (tokens_in_prefix() > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), CONTEXT_TOKENS
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with one seventh held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the rest."""
    n_bytes = F.length(text_bytes()).cast("long")
    return with_repeats_removed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` of ``n_folds`` stable, balanced folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
