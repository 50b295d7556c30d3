"""Test that the quality classifier separates prose from junk and matches its reference formulas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import documents, junk, prose, table, with_clashing_columns
from tillhouse.llm.quality import (
    STATISTICS,
    QualityModel,
    filter_by_quality,
    quality_scores,
    text_statistics,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_texts():
    return [
        (junk if seed % 4 == 0 else prose)(seed, 10 + seed * 13 % 500)
        for seed in range(240)
    ]


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, ["Go go GO go 42!\nOk.", None, ""])
    actual = dict(collect_rows(docs_df.select("doc_id", text_statistics())))
    ratios = [4 / 20, 2 / 20, 1 / 20, 1 / 20, 1 / 7, 3 / 7, 3 / 7, 1 / 7]
    assert actual[0] == pytest.approx(
        [*np.log1p([6, 19 / 7, 3]), *np.arcsin(np.sqrt(ratios))]
    )
    assert actual[1] == actual[2] == (0,) * len(STATISTICS)


def test_scores_match_regularized_gaussian_posteriors(spark):
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    classes = [
        rng.normal(0.2, 1.3, (40, num_features)),
        rng.normal(0, 1, (70, num_features)),
    ]
    rows = [
        (point, label)
        for label, points in enumerate(classes)
        for point in points.tolist()
    ]
    training_df = table(spark, rows, "statistics array<double>, quality int")
    points = np.vstack(classes)
    covariances = [np.cov(class_points.T, bias=True) for class_points in classes]
    densities = []
    for class_points, covariance in zip(classes, covariances):
        regularized_cov = 0.8 * (0.7 * covariance + 0.3 * np.mean(covariances, axis=0))
        regularized_cov += 0.2 * np.diag(points.var(axis=0) + 1e-4)
        deviations = points - class_points.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(regularized_cov), deviations
        )
        densities.append(
            (len(class_points) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(regularized_cov) ** 0.5
        )
    scores_df = training_df.select(
        QualityModel.fit(training_df, pooling=0.3, ridge=0.2).score(F.col("statistics"))
    )
    assert [score for (score,) in collect_rows(scores_df)] == pytest.approx(
        densities[1] / sum(densities)
    )


def test_filter_drops_unlabelled_junk_and_keeps_unlabelled_prose(spark):
    rows = [
        *enumerate(make_labelled_texts()),
        (None, prose("null", 90)),
        *[(301, prose("twice", 90))] * 2,
    ]
    labels = [(doc, int(doc % 4 > 0)) for doc in range(160)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (999, 0),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    filtered_df = filter_by_quality(
        docs_df, with_clashing_columns(table(spark, labels, LABELS_SCHEMA))
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(doc, "score") for doc, _ in rows if doc is None or doc % 4],
    )


def test_scores_empty_and_very_long_texts(spark):
    texts = [*make_labelled_texts(), None, "", prose("long", 300_000), "x" * 2_000_000]
    labels_df = table(
        spark, [(doc, int(doc % 4 > 0)) for doc in range(240)], LABELS_SCHEMA
    )
    scores = dict(collect_rows(quality_scores(documents(spark, texts), labels_df)))
    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[240] == scores[241]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    scores_df = quality_scores(
        documents(spark, ["some text", "$$$"]), table(spark, labels, LABELS_SCHEMA)
    )
    assert_rows(scores_df, [(0, score), (1, score)])


def test_empty_input(spark):
    assert_rows(
        quality_scores(documents(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA)), []
    )
