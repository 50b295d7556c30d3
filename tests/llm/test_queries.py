"""Test the built-in queries on the sample corpus against SQL, brute-force results or held-out labels."""

import hashlib
import zlib

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.llm.test_substring_dedup import brute_force_dedup
from tillhouse.llm import queries, queries_sql


@pytest.fixture(scope="module")
def sample(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return dict(
        collect_rows(
            run_sql("SELECT doc_id, coalesce(text, '') FROM documents", sample)
        )
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_embedding_components(spark, sample):
    assert_matches_sql(
        queries.embedding_components(spark, sample),
        queries_sql.COSINE_COMPONENTS,
        sample,
    )


def test_jaccard_components(spark, sample):
    assert_matches_sql(
        queries.jaccard_components(spark, sample),
        queries_sql.SHINGLE_COMPONENTS,
        sample,
    )


def test_document_quality_predicts_held_out_labels(spark, sample, texts):
    scored = {
        doc: rest
        for doc, *rest in collect_rows(queries.document_quality(spark, sample))
    }
    assert {doc: held_out for doc, (held_out, *_) in scored.items()} == {
        doc: assign_fold(doc, 3) == 1 for doc in texts
    }
    labels = collect_rows(run_sql("SELECT doc_id, quality FROM labels", sample))
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scored[doc][2] == label
                    for doc, target in labels
                    if target == label and scored[doc][0]
                ]
            )
            > 0.9
        )


def test_benchmark_leaks_counts_items_per_document(spark, sample, texts):
    items = [
        text.lower()
        for (text,) in collect_rows(run_sql("SELECT text FROM benchmark", sample))
    ]
    expected = [
        (doc, sum(item in text.lower() for item in items))
        for doc, text in texts.items()
    ]
    assert_rows(
        queries.benchmark_leaks(spark, sample).select("doc_id", "n_items"), expected
    )


def test_token_counts_and_packed_pieces(spark, sample, texts, encode):
    encoded = {doc: encode(text) for doc, text in texts.items()}
    expected = [
        (doc, len(texts[doc].encode()), len(ids), len(ids) > 1024)
        for doc, ids in encoded.items()
    ]
    assert_rows(
        queries.token_counts(spark, sample).drop("chars_within_limit"), expected
    )
    pieces = collect_rows(queries.packed_pieces(spark, sample))
    for doc, start, length, checksum, doc_tokens, *_ in pieces:
        ids = np.array([*encoded[doc], 0], "<u4")
        assert (checksum, doc_tokens) == (
            zlib.crc32(ids[start : start + length]),
            len(ids),
        )
    total = sum(piece[2] for piece in pieces)
    assert (
        total
        == sum(len(ids) + 1 for ids in encoded.values())
        > 0.995 * 1024 * len({piece[5] for piece in pieces})
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample, texts
):
    actual = np.array(
        sorted(collect_rows(queries.language_model_scores(spark, sample)))
    )
    sql = queries_sql.WORD_FREQUENCY_SCORES.replace(
        "$held_out", str([doc for doc in texts if assign_fold(doc, 7) == 2])
    )
    assert actual[:, :-1] == pytest.approx(
        np.array(sorted(collect_rows(run_sql(sql, sample)))), rel=1e-9
    )
    base_score, score = actual[actual[:, 1] == 1, -2:].sum(axis=0)
    assert 0.97 * base_score < score < 0


def test_repeated_substrings(spark, sample, texts):
    expected = [
        (
            doc,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc, text), (spans, deduped) in zip(
            texts.items(), brute_force_dedup(texts.values(), 200)
        )
    ]
    assert_rows(queries.repeated_substrings(spark, sample), expected)
