"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
)
from tillhouse.llm.substring_dedup import (
    remove_repeats,
    find_repeated_spans,
    with_repeats_removed,
)
from tillhouse.llm.suffix_buckets import suffix_buckets


def brute_force_dedup(texts, length):
    """Yield each text's duplicate spans and the bytes left after removing them."""
    blobs = [(text or "").encode() for text in texts]
    counts = Counter(
        blob[start : start + length]
        for blob in blobs
        for start in range(len(blob) - length + 1)
    )
    for blob in blobs:
        covered = np.zeros(len(blob), bool)
        for start in range(len(blob) - length + 1):
            if counts[blob[start : start + length]] > 1:
                covered[start : start + length] = True
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(blob)), covered.__getitem__)
            if is_covered
        ]
        yield tuple((run[0], run[-1] + 1) for run in runs), np.frombuffer(
            blob, np.uint8
        )[~covered].tobytes()


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes), st.integers(1, 25)
)
def test_suffix_buckets_preserve_prefix_order(data, depth):
    buckets = suffix_buckets(np.frombuffer(data, np.uint8), depth)
    pairs = sorted(
        {
            (data[start : start + depth], buckets[start])
            for start in range(len(data) - depth + 1)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


@pytest.mark.parametrize(
    ("length", "gram", "crowd"), [(14, 5, 10**6), (14, 9, 4), (3, 64, 1)]
)
def test_finds_dense_repeats_in_binary_alphabet(
    spark, small_blocks, length, gram, crowd
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(200)]
    texts += [
        "c" * length,
        "d" * (length + 1),
        ("efg" * length)[: length + 2],
        ("hij" * length)[: length + 3],
    ]
    expected = [
        (doc, spans)
        for doc, (spans, _) in enumerate(brute_force_dedup(texts, length))
        if spans
    ]
    assert_rows(
        find_repeated_spans(documents(spark, texts), length, gram, crowd).drop(
            "version"
        ),
        expected,
    )


def test_deduplicates_shared_passages_exact_copies_and_edge_cases(spark):
    passage = prose("passage", 60)
    long = prose("long", 60_000)
    split = prose("split", 50)
    at_min, below_min = (
        prose(seed, 90).replace("é", "e")[:size]
        for seed, size in (("x", 200), ("y", 199))
    )
    texts = [f"{prose(seed, 9)} {passage} {prose(-seed, 7)}" for seed in range(1, 1200)]
    texts += [
        None,
        "",
        "short",
        "short",
        long,
        replace_random_words(long[:9000], 0, 25),
        "ab" * 40_000,
        prose(2, 99),
        prose(2, 99),
    ]
    texts += [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        split[:150],
        split[150:],
        split,
    ]
    deduped_df = with_repeats_removed(with_clashing_columns(documents(spark, texts)))
    expected = [
        (doc, *result) for doc, result in enumerate(brute_force_dedup(texts, 200))
    ]
    assert [spans for _, spans, _ in expected[-7:]] == [((1, 201),)] * 2 + [()] * 5
    assert_rows(deduped_df.select("doc_id", "removed_spans", "kept_bytes"), expected)


def test_remove_repeats_preserves_utf8_boundaries_and_columns(spark):
    # The duplicate span extends into the first UTF-8 byte of the accented characters.
    rows = [
        (1, "one 12345678é!"),
        (2, "two:12345678è?"),
        (3, "12345678\n"),
        (None, "12345678"),
        (4, None),
        (5, " "),
    ]
    rows += [(6, "a row that comes twice")] * 2
    docs_df = with_clashing_columns(table(spark, rows))
    deduped_df = remove_repeats(docs_df, 8)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "one !"), (2, "two:?"), *rows[3:]]
    assert_rows(
        deduped_df.select("doc_id", "text", "rest"),
        [(*row, "rest") for row in expected],
    )


def test_empty_input(spark):
    assert_rows(remove_repeats(documents(spark, [])), [])
