"""From raw documents to packed training sequences.

    python corpus_pipeline.py <data folder> <new output folder>

The data folder contains ``documents``, ``labels`` and ``benchmark`` as ``<table>.parquet``. Each stage
reads the previous stage's full output from Parquet in the session's checkpoint directory, so
losing an executor recomputes at most part of one stage.

Every stage handles texts of any length without truncation and returns empty output for empty input.
All stages except the last preserve every input column, regardless of its name.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import split_question_answer, drop_leaking_documents
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.substring_dedup import remove_repeats
from tillhouse.llm.tables import read_table, run_stages
from tillhouse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on all labelled documents.

    Null text is scored as empty text. Each row is scored on its text alone, including duplicate rows
    and rows with a null id. Rows scoring exactly 0.5, as all do when there are no labels, are kept.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    A similarity of exactly 0.75 counts as a match. Rows with null or empty text or a null id never
    match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining duplicate 200-byte substrings and drop documents that become empty.

    Every occurrence is removed, including the first. Null, empty and short texts, and rows with a null
    id, are unchanged. Duplicate rows do not count as additional occurrences.
    """
    return remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item.

    Each row is checked on its text alone, so null and empty texts are kept. An overlap equal to the
    threshold counts as a leak. Null, empty and duplicate benchmark items are tolerated.
    """
    return drop_leaking_documents(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and pack them into 1024-token sequences.

    Every row is packed; null or empty text yields only the end-of-text token. Chunks of equal length
    are placed in input order.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    stages = ((name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES)
    return run_stages(read_table(spark, sf_dir, "documents"), stages)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
