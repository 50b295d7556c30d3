"""Test that retrieval matches brute-force scoring and that injected benchmark items are detected."""

from collections import Counter
from math import log

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
)
from tillhouse.llm.bm25 import InvertedIndex, bm25_postings
from tillhouse.llm.decontamination import (
    split_question_answer,
    drop_leaking_documents,
    with_leaks,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
@pytest.mark.parametrize("entries", [1, 40, 700])
def test_block_max_wand_returns_all_entries_above_threshold(entries, threshold):
    rng = np.random.default_rng(entries)
    term_probs = 1 / np.arange(1, 301) ** 0.7
    impacts = (rng.random((entries, 300)) < term_probs) * rng.random(
        (entries, 300)
    ) ** 3
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_matrix = rng.random((200, 300)) < term_probs * rng.uniform(0, 3, (200, 1))
    query_matrix[:20] |= impacts[rng.integers(0, entries, 20)] > 0
    entry, term = np.nonzero(impacts)
    index = InvertedIndex.build(term, entry, impacts[entry, term])
    query, term = np.nonzero(query_matrix)
    term_ids = index.term_numbers(term)
    hits = index.search(query[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    scores = query_matrix @ impacts.T
    assert (
        sorted(list(row[:2]) for row in collect_rows(hits))
        == np.argwhere(scores >= threshold - 1e-9).tolist()
    )
    assert hits["score"].to_numpy() == pytest.approx(
        scores[hits["query"].to_numpy(), hits["entry"].to_numpy()]
    )


def test_impacts_are_normalized_bm25_weights(spark):
    entries = ["aab", "bc", "bcdd"]
    occurrences = table(
        spark,
        [(entry, term) for entry in entries for term in entry],
        "entry string, term string",
    )

    def bm25_weight(entry, term):
        doc_freq = sum(term in other for other in entries)
        tf = entry.count(term)
        return (
            log(1 + (3.5 - doc_freq) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * len(entry) / 3))
        )

    expected = {
        (entry, term): bm25_weight(entry, term)
        / sum(bm25_weight(entry, other) for other in Counter(entry))
        for entry in entries
        for term in entry
    }
    assert {
        row[:2]: row[2] for row in collect_rows(bm25_postings(occurrences, ["entry"]))
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_words", [10**6, 1200])
def test_detects_injected_items_at_any_position(spark, index_words):
    items = [
        (
            item_id,
            prose(("question", item_id), 12 + 3 * item_id),
            prose(("answer", item_id), 6),
        )
        for item_id in range(40)
    ]
    contaminated = [
        f"{prose(doc_id, doc_id * 5)} {items[doc_id % 40][1]} {items[doc_id % 40][2]} {prose(-doc_id, doc_id % 7 * 20)}"
        for doc_id in range(120)
    ]
    clean = [prose(("clean", doc_id), 300) for doc_id in range(100)]
    leaks_df = with_leaks(
        documents(spark, contaminated + clean),
        table(spark, items, ITEMS_SCHEMA),
        index_words=index_words,
    )
    expected = [
        (doc_id, ((doc_id % 40, 1.0, 1.0, 1.0),) if doc_id < 120 else ())
        for doc_id in range(220)
    ]
    assert_rows(leaks_df.select("doc_id", "leaks"), expected)


def test_leak_detection_handles_reformatting_partial_matches_and_edge_cases(spark):
    question = prose("question", 40)
    cjk_text = "天地玄黄宇宙洪荒日月盈昃"
    items = [(1, question, "42")] * 2 + [
        (None, cjk_text, None),
        (3, None, "x"),
        (4, "", ""),
        (5, "too short", "yes"),
    ]
    cases = {
        question.upper().replace(" ", " — ") + " “42”": [(1, 1.0)],
        replace_random_words(question, 0, 2): [(1, 0.0)],
        f"{prose('long', 200_000)} {question}": [(1, 0.0)],
        f"前言{cjk_text}。": [(None, None)],
        " ".join(sorted(question.split())): [],
        "too short yes": [],
        "": [],
        None: [],
    }
    leaks_df = with_leaks(
        *map(
            with_clashing_columns,
            (documents(spark, cases), table(spark, items, ITEMS_SCHEMA)),
        )
    )
    actual_df = leaks_df.selectExpr(
        "doc_id", "arrays_zip(leaks.item_id, leaks.answer_overlap)"
    )
    assert_rows(actual_df, list(enumerate(map(tuple, cases.values()))))


def test_drops_leaking_documents_and_preserves_columns(spark):
    item = prose("item", 30)
    rows = [
        (1, item),
        (None, item),
        (None, "fine"),
        (2, None),
        (3, "twice"),
        (3, "twice"),
    ]
    docs = with_clashing_columns(table(spark, rows))
    items = split_question_answer(
        table(spark, [(1, item), (2, None), (3, "")], "item_id long, text string")
    )
    clean_df = drop_leaking_documents(docs, items)
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id", "text", "leaks"),
        [(*row, "leaks") for row in rows[2:]],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert_rows(
        with_leaks(documents(spark, ["text"]), table(spark, [], ITEMS_SCHEMA)),
        [(0, "text", ())],
    )
    assert_rows(
        with_leaks(
            documents(spark, []), table(spark, [(1, prose(1, 20), None)], ITEMS_SCHEMA)
        ),
        [],
    )
