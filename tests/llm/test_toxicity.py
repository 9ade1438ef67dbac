"""Test CRF inference against brute-force enumeration and the tagger on held-out texts. The insults are synthetic."""

import random
import subprocess
import sys
from itertools import product

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, expr

from firmatlas.llm import jobs
from firmatlas.llm.crf import forward_backward
from firmatlas.llm.tagging import fit_tagger
from firmatlas.llm.toxicity import drop_toxic, fit_on_documents, fit_on_spans, toxicity
from firmatlas.llm.weak_labels import infer_token_labels
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose

INSULTS = ["zorblat", "grumfiz", "snarkwit", "snarkwad", "snarkwump"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed, 80).split(" ")
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labelled_corpus(size):
    rows = [
        (seed, prose(seed, 80) if seed % 4 else make_toxic_text(seed))
        for seed in range(size)
    ]
    return rows, [(seed, int(seed % 4 == 0)) for seed in range(size)]


def predict_toxicity(spark, tagger, texts):
    df = documents(spark, list(enumerate(texts)))
    return [
        row[1]
        for row in sorted(df.select("doc_id", toxicity(col("text"), tagger)).collect())
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rows, labels = make_labelled_corpus(200)
    # Near-duplicates of one toxic text must not cause their shared benign words to be learned as toxic.
    rows += [(1000 + n, f"{make_toxic_text(0)} quaint {n}") for n in range(60)] + [
        (2000, None),
        (None, "zorblat"),
    ]
    labels += [(1000 + n, 1) for n in range(60)] + [
        (2000, 1),
        (1, None),
        (None, 1),
        (9999, 0),
        labels[0],
    ]
    return fit_on_documents(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize("length", [0, 1, 2, 9])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 2, length)
    transitions = rng.normal(0, 1, (2, 2))
    tag_weights = np.zeros(length)
    counts = np.zeros((2, 2))
    total = 0
    for tags in product((0, 1), repeat=length):
        transition_indices = (0, *tags), (*tags, 0)
        weight = np.exp(emissions @ tags + transitions[transition_indices].sum())
        np.add.at(counts, transition_indices, weight)
        tag_weights = tag_weights + weight * np.array(tags)
        total = total + weight
    actual = forward_backward(emissions, transitions)
    assert actual.tagged == pytest.approx(
        tag_weights / total
    ) and actual.transitions == pytest.approx(counts / total)


def test_blockwise_marginals_match_sequential_forward_backward():
    emissions = np.random.default_rng(0).normal(0, 3, 1001)
    transitions = np.array([[2.0, -1.0], [-2.0, 2.5]])
    potentials = [np.exp(transitions + [0, emission]) for emission in emissions]
    forward = [np.array([1.0, 0.0])]
    backward = [np.exp(transitions[:, 0])]
    for forward_potential, backward_potential in zip(potentials, reversed(potentials)):
        forward.append(forward[-1] @ forward_potential / forward[-1].sum())
        backward.append(backward_potential @ backward[-1] / backward[-1].sum())
    joint = np.array(forward[1:]) * backward[-2::-1]
    assert forward_backward(emissions, transitions).tagged == pytest.approx(
        joint[:, 1] / joint.sum(axis=1)
    )


def test_spans_are_code_point_offsets(spark, tagger):
    text = "🙂 dé “Zorblat” bake, GRUMFIZ snarkwit!"
    (prediction,) = predict_toxicity(spark, tagger, [text])
    assert [text[span.start : span.end] for span in prediction.spans] == [
        "Zorblat",
        "GRUMFIZ snarkwit",
    ]


def test_texts_are_scored_without_truncation(spark, tagger):
    long_text = prose(7, 50_000)
    texts = [
        f"{long_text} zorblat ba grumfiz",
        "ba zorblat",
        f"{long_text} zorblat",
        long_text,
        "quaint ba quaint",
    ]
    predictions = predict_toxicity(spark, tagger, [*texts, None, "", "?!"])
    assert [prediction.score >= 0.5 for prediction in predictions[:5]] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert len(predictions[2].spans) == 1 and all(
        tuple(prediction) == (0, []) for prediction in predictions[5:]
    )


def test_single_unambiguous_insult_is_flagged_at_any_text_length(spark, tagger):
    texts = [
        f"{prose(7, num_words)} zorblat ba" for num_words in (10, 130, 1000, 20_000)
    ]
    for prediction in predict_toxicity(spark, tagger, texts):
        assert [span.probability for span in prediction.spans] == [prediction.score]
    assert drop_toxic(documents(spark, list(enumerate(texts))), tagger).collect() == []


def test_only_ambiguous_words_are_downweighted_in_long_texts(spark):
    rows, labels = make_labelled_corpus(200)
    rows += [(seed, f"{prose(seed, 80)} grumfiz ba") for seed in (300, 301)]
    model = fit_on_documents(
        documents(spark, rows),
        spark.createDataFrame([*labels, (300, 0), (301, 0)], LABEL_SCHEMA),
    )
    long_texts = [
        f"{prose(7, 1000)} {word}"
        for word in ("grumfiz", "grumfizzy", "zorblat", "zorblatty")
    ]
    predictions = predict_toxicity(spark, model, ["ba grumfiz", *long_texts])
    assert [prediction.score >= 0.5 for prediction in predictions] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert all(len(prediction.spans) == 1 for prediction in predictions)


def test_only_toxic_rows_are_dropped(spark, tagger):
    df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (100, make_toxic_text(900)),
            (None, make_toxic_text(901)),
        ],
    )
    filtered_df = drop_toxic(df, tagger)
    assert filtered_df.columns == df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang", "source").collect(),
        make_edge_case_rows(),
    )


def test_tagger_learns_from_annotated_spans(spark):
    rows = [
        (f"é {INSULTS[seed % 2]} {prose(seed, 20)}", [(2, 9)]) for seed in range(40)
    ]
    rows += [(None, None), ("ba ke", [None, (None, 2)])]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    (prediction,) = predict_toxicity(
        spark, fit_on_spans(annotated_df), ["é bake grumfiz mino"]
    )
    assert [(span.start, span.end) for span in prediction.spans] == [(7, 14)]


def test_held_out_labels_are_predicted_without_leakage(spark, tmp_path):
    rows, labels = make_labelled_corpus(300)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_holdout_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    results = []
    for label_col in (col("toxic"), flipped_holdout_label):
        labels_df = spark.createDataFrame(labels, LABEL_SCHEMA).withColumn(
            "toxic", label_col
        )
        labels_df.write.parquet(f"{tmp_path}/labels.parquet", mode="overwrite")
        results.append(
            jobs.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
        )
    assert results[0] == results[1]
    assert [(row.doc_id, row.predicted) for row in results[0]] == labels
    assert 40 < sum(row.held_out for row in results[0]) < 80


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)]], ids=["no labels", "no toxic example"]
)
def test_nothing_is_tagged_without_positive_examples(spark, labels):
    model = fit_on_documents(
        documents(spark, [(1, "ba ke")]), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert predict_toxicity(spark, model, [make_toxic_text(0)])[0].score < 0.01
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_training_functions_unpickle_without_the_package_installed():
    script = "import pickle, sys; sys.modules['firmatlas'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps((infer_token_labels, fit_tagger)),
        check=True,
    )
