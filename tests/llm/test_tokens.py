"""Test prefix token counts and sequence packing against the tokenizer library."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import documents, prose, table, with_clashing_columns
from tillhouse.llm import byte_bpe
from tillhouse.llm.byte_bpe import TOKENIZER_FOLDER_VARIABLE, WHITE_SPACE
from tillhouse.llm.packing import assemble_sequences, pack_documents, pad_sequences
from tillhouse.llm.packing_plan import plan_runs, solve_repeat_counts
from tillhouse.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
    truncate_to_budget,
)

# Text fragments that exercise edge cases in pre-tokenization and BPE merging.
FRAGMENTS = [
    *WHITE_SPACE,
    *"  \n\n\n''''...==aaeelrsvtmd019",
    "\x1c",
    "\x00",
    "'ll",
    "'re",
    "'ve",
    "'s",
    "the",
    " the",
    "ing",
    "é",
    "ß",
    "中文",
    "🙂",
    "<|endoftext|>",
    "<|end",
    "|>",
    " unbelievable",
    "aaaaaaa",
    "--------",
    "000000",
]


def generate_edge_case_texts(count):
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def test_prefix_token_counts_match_reference_tokenizer(spark, encode):
    texts = [*generate_edge_case_texts(2500), prose(0, 150)]
    expected = [
        (
            doc,
            len(text.encode()),
            tuple(len(encode(text[: end + 1])) for end in range(len(text))),
        )
        for doc, text in enumerate(texts)
    ]
    assert_rows(prefix_token_counts(documents(spark, texts)), expected)


def test_prefix_lookups_handle_non_monotonic_token_counts(spark, encode):
    rows = [
        (1, "an unbelievable international thing"),
        (2, None),
        (None, ""),
        (3, "🙂🙂"),
        (3, "🙂🙂"),
    ]

    def max_prefix_length(text, budget):
        return max(
            end for end in range(len(text) + 1) if len(encode(text[:end])) <= budget
        )

    budgets = (0, 1, 2, 3, 99)
    actual_df = prefix_token_counts(with_clashing_columns(table(spark, rows))).select(
        "doc_id",
        tokens_in_prefix(),
        tokens_in_prefix(0),
        tokens_in_prefix(10),
        *map(longest_prefix_within, budgets),
    )
    expected = [
        (
            doc,
            len(encode(text)),
            0,
            len(encode(text[:10])),
            *(max_prefix_length(text, budget) for budget in budgets),
        )
        for doc, text in ((doc, text or "") for doc, text in rows)
    ]
    assert len(encode("an unbelie")) > len(encode("an unbelievable"))
    assert_rows(actual_df, expected)


def test_truncates_to_longest_prefix_within_per_row_budget(spark, encode):
    rows = [
        (doc % 9, text)
        for doc, text in enumerate(
            [*generate_edge_case_texts(200), "", None, prose(0, 50)]
        )
    ] * 2

    def truncate(budget, text):
        return (
            text
            and text[
                : max(
                    end
                    for end in range(len(text) + 1)
                    if len(encode(text[:end])) <= budget
                )
            ]
        )

    docs_df = with_clashing_columns(
        table(spark, [*rows, (None, "text"), (-1, "text")], "budget int, text string")
    )
    actual_df = truncate_to_budget(docs_df, F.col("budget"))
    assert actual_df.dtypes == docs_df.dtypes
    assert_rows(
        actual_df.select("budget", "text"),
        [*((row[0], truncate(*row)) for row in rows), (None, ""), (-1, "")],
    )


def test_counts_tokens_in_very_long_texts_and_words(spark, encode):
    texts = [prose(1, 300_000), "ab" * 60_000, " " * 50_000 + "x"]
    counts_df = prefix_token_counts(documents(spark, texts)).select(
        "doc_id", tokens_in_prefix()
    )
    assert_rows(counts_df, [(doc, len(encode(text))) for doc, text in enumerate(texts)])


def test_token_ids_are_correct_after_word_cache_overflow(monkeypatch, encode):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 5000)
    encoder = byte_bpe.encoder(
        Path(
            os.environ[TOKENIZER_FOLDER_VARIABLE], byte_bpe.DEFAULT_TOKENIZER
        ).read_text()
    )
    for seed in range(30):
        texts = [prose(seed, 10 * seed), *generate_edge_case_texts(seed)]
        flat_ids, offsets = encoder(pa.array(texts))
        assert [ids.tolist() for ids in np.split(flat_ids, offsets[1:-1])] == list(
            map(encode, texts)
        )


def test_rejects_non_byte_level_tokenizer(spark):
    tokenizer_path = Path(os.environ[TOKENIZER_FOLDER_VARIABLE], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        prefix_token_counts(documents(spark, []), str(tokenizer_path))


def test_empty_input(spark):
    assert_rows(prefix_token_counts(documents(spark, [])), [])
    assert_rows(truncate_to_budget(documents(spark, []), 5), [])
    assert_rows(pack_documents(documents(spark, [])), [])


@pytest.mark.parametrize("window", [37, 1024])
def test_packing_round_trips_every_document(spark, encode, window):
    texts = [prose(seed, seed * 7 % 400) for seed in range(500)]
    texts += [
        *generate_edge_case_texts(300),
        None,
        "",
        prose("long", 30_000),
        *[prose("same", 170)] * 400,
    ]
    pieces_df = pack_documents(with_clashing_columns(documents(spark, texts)), window)
    ids_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for doc, start, length, ids, doc_tokens, sequence_id, offset in sorted(
        collect_rows(pieces_df)
    ):
        assert (start, 4 * length) == (len(ids_by_doc[doc, doc_tokens]), len(ids))
        ids_by_doc[doc, doc_tokens] += np.frombuffer(ids, "<u4").tolist()
        sequences[sequence_id].append((offset, length, ids))
    assert ids_by_doc == {
        (doc, len(ids) + 1): [*ids, 0] for doc, ids in enumerate(map(encode, texts))
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in map(sorted, sequences.values()):
        ends = np.cumsum([length for _, length, _ in parts]).tolist()
        assert [offset for offset, *_ in parts] == [0, *ends[:-1]] and ends[
            -1
        ] <= window
    assert sum(map(len, ids_by_doc.values())) > 0.99 * window * len(sequences)
    expected = [
        (sequence_id, b"".join(ids for *_, ids in sorted(parts)))
        for sequence_id, parts in sequences.items()
    ]
    assert_rows(
        assemble_sequences(pieces_df).select("sequence_id", "token_ids"), expected
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces_df = pack_documents(table(spark, [(1, "a b"), (1, "a b"), (None, "a")]), 8)
    assert_rows(
        pieces_df.select("doc_id", "length", "sequence_id"),
        [(1, 3, 0), (1, 3, 0), (None, 2, 0)],
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def make_ids(length, padding=0):
        return np.array([7] * length + [50_256] * padding, "<u4").tobytes()

    paddings = {1: 0, 3: 5, 4: 0, 7: 1, 8: 0, 9: 0}
    df = table(spark, zip(map(make_ids, paddings)), "token_ids binary")
    assert_rows(
        pad_sequences(df, 8, 50_256),
        [(make_ids(length, pad), length) for length, pad in paddings.items()],
    )


def test_solver_finds_perfect_packing_where_greedy_fails():
    runs = plan_runs({5: 10**9, 4: 10**9, 3: 3 * 10**9, 2: 10**9}, window=10)
    assert {run.stride for run in runs} == {10}


@given(st.lists(st.integers(0, 1000), min_size=12, max_size=12))
@settings(deadline=None)
def test_solution_satisfies_kkt_conditions(target_counts):
    patterns = np.array(
        [
            (a, b, 12 - a - b)
            for a in range(13)
            for b in range(a + 1)
            if 0 <= 12 - a - b <= b
        ]
    )
    matrix = np.array(
        [np.bincount(pattern, minlength=13)[1:] for pattern in patterns]
    ).T
    repeat_counts = solve_repeat_counts(patterns, np.array([0, *target_counts]))
    neg_gradient = matrix.T @ (target_counts - matrix @ repeat_counts)
    assert (
        repeat_counts.min() >= 0
        and neg_gradient.max() < 1e-5
        and abs(neg_gradient @ repeat_counts) < 1e-3
    )
