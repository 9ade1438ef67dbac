"""Tests for text statistics against a pure Python reference, and for robust covariance with injected outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from firmatlas.llm import jobs
from firmatlas.llm.quality import drop_low_quality, evaluate_quality
from firmatlas.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_statistics_match_python_reference(spark):
    unique_words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:16],
        ["a"] * 4,
    ]
    rows = make_edge_case_rows() + [
        (300 + i, " ".join(words), "xx", str(i))
        for i, words in enumerate(boundary_cases)
    ]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in results],
        [(row[0], *reference_statistics(row[1] or "")) for row in rows],
    )
    assert not any(
        row.kept or row.distance is not None for row in results if row.base_failed
    )
    assert all(row.kept for row in results if row.doc_id in (101, 301, 302))


def test_robust_covariance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.6, 0.0], [1.6, 1.0, 0.0], [0.0, 0.0, 0.25]])
    clean = rng.multivariate_normal([10, -3, 0], covariance, 4000)
    contaminated = np.concatenate([clean, rng.normal([10, 3, 0], 0.3, (1000, 3))])
    groups = {"clean": clean, "tainted": contaminated, "constant": np.ones((5, 3))}
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = (
        spark.createDataFrame(rows, "group string, x array<double>").coalesce(2).cache()
    )
    fitted = {
        row.group: row for row in fit_robust_covariance(points_df, [0.05] * 3).collect()
    }
    fitted_covariances = {
        name: np.linalg.inv(np.reshape(row.precision, (3, 3)))
        for name, row in fitted.items()
    }
    assert fitted["tainted"].centre == pytest.approx([10, -3, 0], abs=0.1)
    assert fitted_covariances["clean"] == pytest.approx(covariance, rel=0.15, abs=0.1)
    assert fitted_covariances["tainted"][1, 1] < 1.6 < 6 < np.cov(contaminated.T)[1, 1]
    assert fitted_covariances["constant"] == pytest.approx(0.05**2 * np.eye(3))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_outliers_are_detected_per_source(spark):
    def make_tabular_text(seed):
        return prose(seed, 200).replace(" ", " | ")

    rows = [(seed, prose(seed, 100 + 10 * seed), "en", "prose") for seed in range(30)]
    rows += [(seed, make_tabular_text(seed), "en", None) for seed in range(30, 50)]
    rows += [rows[0], (None, prose(99, 150), "en", "prose")]
    # The low-quality duplicates outnumber the valid documents in their source, and one shares its ID with a valid document.
    low_quality_rows = [
        (doc_id, make_tabular_text(0), "en", "prose")
        for doc_id in (0, None, *range(100, 200))
    ] + [(300, None, "en", None)]
    df = documents(spark, rows + low_quality_rows)
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang", "source").collect(), rows
    )


def test_quality_predictions_agree_with_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_df = jobs.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labelled_df.filter("n_words >= 50").collect()
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
