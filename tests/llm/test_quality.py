"""Tests for text metrics against a Python reference and robust estimates with injected outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import covariance
from tallyhouse.llm.quality import assess_quality
from tallyhouse.sources.scratch import Scratch
from tests.llm.samples import documents, make_edge_case_documents, generate_text
from tests.support import bag, collect_by_key

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a a a a",
        "a b c d e X a b c d e f\n#*$ %&|<>",
        "one\n \n \none\none\r\n\ntwo\ntwo",
        "a b c d e " * 2 + generate_text(1, 40),
        "a b c d e " * 2 + generate_text(1, 39),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]

    quality_df = assess_quality(documents(spark, rows))

    assert bag(quality_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (row[0], *counts(row[1] or "")) for row in rows
    )
    assert set(bag(quality_df, "base_failed", "kept", "distance")) == {
        (True, False, None),
        (False, True, None),
    }


def test_detects_outliers_per_source_at_25_percent_outlier_rate(spark):
    def generate_uppercase_text(seed):
        return generate_text(seed).upper()

    groups = {
        ("web", True): [generate_text(n) for n in range(60)],
        ("web", False): [
            *map(generate_uppercase_text, range(10)),
            *(generate_text(n).replace(" ", " | ") for n in range(10)),
        ],
        ("telegrams", True): list(map(generate_uppercase_text, range(40))),
        ("telegrams", False): [generate_text(0)],
        ("copies", True): [generate_text(1)] * 40 + [generate_text(2)],
        (None, True): [generate_text(3)],
        (None, False): [generate_text(3).replace(" ", "### ")],
    }
    cases = [
        (text, source, should_keep)
        for (source, should_keep), texts in groups.items()
        for text in texts
    ]
    rows = [
        (doc_id, text, "en", source) for doc_id, (text, source, _) in enumerate(cases)
    ]

    actual = collect_by_key(assess_quality(documents(spark, rows)), "doc_id", "kept")

    assert actual == {
        doc_id: should_keep for doc_id, (_, _, should_keep) in enumerate(cases)
    }


def test_mcd_recovers_correlated_gaussian_despite_outlier_cluster(spark):
    rng = np.random.default_rng(1)
    true_cov = np.array([[400.0, 360.0], [360.0, 400.0]])
    inliers = rng.multivariate_normal([100, -50], true_cov, 3000)
    outliers = rng.normal([140, -90], 2, (500, 2))
    rows = [("clean", *point) for point in inliers.tolist()]
    rows += [("dirty", *point) for point in np.vstack([inliers, outliers]).tolist()]
    points_df = spark.createDataFrame(rows, "cohort string, x double, y double")

    with Scratch(spark) as scratch:
        models_df = covariance.fit_mcd(points_df, ["x", "y"], 0.7, 10, scratch)
        models_by_cohort = {row.cohort: row for row in models_df.collect()}
        scored_rows = covariance.with_distance(
            points_df.filter("cohort = 'dirty'"), models_df, ["x", "y"]
        ).collect()

    for model in models_by_cohort.values():
        cholesky_factor = np.array([[model.factor[0][0], 0], model.factor[1]])
        estimated_cov = cholesky_factor @ cholesky_factor.T
        assert model.center == pytest.approx([100, -50], abs=2.5)
        assert estimated_cov == pytest.approx(
            true_cov, rel=0.15 if model.cohort == "clean" else 0.5
        )
        assert model.log_det == pytest.approx(np.linalg.slogdet(estimated_cov)[1])
        if model.cohort == "dirty":
            deviations = (
                np.array([(row.x, row.y) for row in scored_rows]) - model.center
            )
            expected_distances = (
                deviations @ np.linalg.inv(estimated_cov) * deviations
            ).sum(axis=1)
            assert [row.distance for row in scored_rows] == pytest.approx(
                expected_distances
            )
            assert (expected_distances > 30).sum() == len(outliers)


@pytest.mark.parametrize("degrees, tabled", [(1, 5.024), (2, 7.378), (6, 14.449)])
def test_chi_square_quantiles_match_reference_values(degrees, tabled):
    assert covariance.chi_square_quantile(0.975, degrees) == pytest.approx(
        tabled, abs=1e-3
    )
