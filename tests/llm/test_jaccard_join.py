"""Test near-duplicate groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    find_component_roots,
    table,
    with_clashing_columns,
    words_of,
)
from tillhouse.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tillhouse.llm.shingles import compute_signatures
from tillhouse.session import recording_scratch


def brute_force_groups(texts, width=5, percent=75):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    roots = find_component_roots(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts():
    """Generate near duplicates on both sides of the threshold, chained edits, and texts sharing a passage."""
    texts = [
        replace_random_words(prose(size, size), (size, variant), variant % 5)
        for size in (9, 30, 70, 130)
        for variant in range(30)
    ]
    chained_text = prose("chain", 90)
    for step in range(25):
        texts.append(chained_text := replace_random_words(chained_text, step, 2))
    texts += [f"{prose(seed, seed % 14)} {prose('passage', 50)}" for seed in range(50)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"class_limits": (2, 6), "tile_docs": 3},
        {"width": 2, "percent": 55, "class_limits": (3,), "tile_docs": 8},
    ],
)
def test_groups_match_brute_force(spark, small_blocks, settings):
    texts = make_near_duplicate_texts()
    expected = brute_force_groups(
        texts, settings.get("width", 5), settings.get("percent", 75)
    )
    assert_rows(
        find_near_duplicate_groups(documents(spark, texts), **settings), expected
    )


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_sets_at_threshold_share_signature_with_valid_overlap_bound(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        union_size = int(rng.integers(1, 200))
        shingles = np.sort(rng.integers(0, 2**64, union_size, dtype=np.uint64))
        frequencies = rng.choice([2, 9, 99], union_size, p=rng.dirichlet([0.3] * 3))
        # The symmetric difference holds either the rarest shingles (the worst case) or random ones.
        order = (
            np.argsort(frequencies, kind="stable")
            if rng.random() < 0.5
            else rng.permutation(union_size)
        )
        symmetric_diff = order[: union_size - -(-union_size * percent // 100)]
        left_mask = rng.random(len(symmetric_diff)) < rng.random()
        results = [
            compute_signatures(
                np.delete(shingles, excluded),
                np.delete(frequencies, excluded),
                union_size - len(excluded),
                percent,
                (4, 20),
            )
            for excluded in (symmetric_diff[left_mask], symmetric_diff[~left_mask])
        ]
        assert len(
            np.intersect1d(
                *(
                    signatures[bounds >= union_size - len(symmetric_diff)]
                    for signatures, bounds in results
                )
            )
        )


def test_pages_sharing_only_boilerplate_are_not_candidates(spark):
    texts = [
        f"{' '.join(f'own{page}-{word}' for word in range(12))} {prose('template', 60)}"
        for page in range(2000)
    ]
    with recording_scratch() as scratch_paths:
        assert (
            find_near_duplicate_groups(documents(spark, texts))
            .where("doc_id != component_id")
            .isEmpty()
        )
    assert spark.read.parquet(
        *(path for path in scratch_paths if "/candidates-" in path)
    ).isEmpty()


def test_handles_empty_short_at_threshold_and_very_long_texts(spark):
    long_text = prose("long", 200_000)
    boundary_texts = ["a b c d e f g", "A  b\tc\nd\ve\ff\rg h", "a b c d e f g x y"]
    texts = [
        None,
        None,
        "",
        "",
        " \n",
        "one two",
        " ONE two ",
        "one two three",
        "É",
        "é",
    ]
    texts += [*boundary_texts, long_text, replace_random_words(long_text, 0, 900)]
    expected = brute_force_groups(texts)
    assert [component for *_, component in expected] == [
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        10,
        12,
        13,
        13,
    ]
    assert_rows(
        find_near_duplicate_groups(with_clashing_columns(documents(spark, texts))),
        expected,
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 80)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 0, 1)),
        (None, text),
        (3, None),
        (4, None),
        (7, "x"),
        (7, "y"),
    ]
    docs = with_clashing_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, text), (None, text), (3, None), (4, None), (7, "x")]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*row, "row") for row in expected],
    )


def test_handles_empty_input(spark):
    assert_rows(find_near_duplicate_groups(documents(spark, [])), [])
