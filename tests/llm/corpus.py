"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "block",
    "component_id",
    "copies",
    "count",
    "digest",
    "doc",
    "host",
    "kept_bytes",
    "key",
    "leaks",
    "length",
    "n_bytes",
    "original",
    "path",
    "place",
    "rest",
    "root",
    "row",
    "score",
    "size",
    "spans",
    "start",
    "statistics",
    "verdict",
    "version",
    "word",
)

_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples, coalesced to two partitions."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(2)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, enumerate(texts))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def prose(seed: object, words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(str(seed))
    sampled_words = (_make_word(int(vocabulary ** rng.random())) for _ in range(words))
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 1, 1, 1])[0]
        for word in sampled_words
    )


def junk(seed: int, size: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy or repetitive, depending on the seed."""
    words = prose(seed, size).split()
    variants = (
        [word.upper() + "!!" for word in words],
        [word + "###" for word in words],
        sorted(words[:4] * size),
    )
    return " ".join(variants[seed % 3])


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word replacements."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = _make_word(rng.randrange(10**6))
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWERCASE_TABLE))


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def _make_word(word_id: int) -> str:
    return "".join(
        ("ta", "ko", "ri", "en", "su", "lo", "mé", "ar", "ni", "ush")[int(digit)]
        for digit in str(word_id)
    )
