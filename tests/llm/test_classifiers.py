"""Tests for the language and quality classifiers, evaluated on held-out rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import additive_model, jobs, language, quality
from halfstar.llm.additive_model import fit_additive_model
from halfstar.llm.training import balanced_sample, bounded_sample
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    is_held_out,
    sort_rows,
    make_edge_case_tables,
    generate_text,
    read_rows,
    make_text_df,
    write_corpus,
)


def test_language_accuracy_on_held_out_documents(setting):
    docs = read_rows(setting[1], "documents", "doc_id", "text", "lang")
    actual = collect_sorted_rows(jobs.document_languages(*setting))
    expected = [
        (doc_id, is_held_out(doc_id, 3, 1), not any(map(str.isalpha, text or "")))
        for doc_id, text, _ in docs
    ]
    assert sort_rows(
        (doc_id, held_out, lang == "und") for doc_id, held_out, lang, _ in actual
    ) == sort_rows(expected)
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und")
        for *_, lang, score in actual
    )
    true_langs = {doc_id: lang for doc_id, text, lang in docs if lang and text}
    correct = [
        true_langs[doc_id] == lang
        for doc_id, held_out, lang, _ in actual
        if held_out and doc_id in true_langs
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_language_score_weights_start_and_end_of_text_equally(spark, odd_corpus):
    docs = jobs.read_corpus_table(spark, odd_corpus, "documents")
    network = language.train_language_network(docs, steps=100)
    rng = random.Random(1)
    text = generate_text(rng, 2000) + " " + generate_text(rng, 6000, "kuzwäjy")
    input_df = make_text_df(spark, [text]).selectExpr(
        "text", "'old' score", "'kept' record"
    )
    result_df = language.identify_languages(input_df, network).drop("text")
    assert collect_sorted_rows(result_df) == [
        (pytest.approx(0.77, abs=0.03), "kept", "bb")
    ]

    untrained = language.train_language_network(docs.filter("lang IS NULL"))
    assert collect_sorted_rows(
        language.identify_languages(input_df, untrained), "lang_pred"
    ) == [("und",)]


def test_learns_language_from_mostly_numeric_documents(spark):
    rng = random.Random(3)
    numeric_texts = [
        generate_text(rng, 100, "kuzwäjy") + " 12 345" * 200_000 for _ in range(10)
    ]
    docs = make_text_df(
        spark, [*numeric_texts, *(generate_text(rng, 100) for _ in range(10))]
    )
    labelled_df = docs.selectExpr("text", "if(doc_id < 10, 'bb', 'aa') AS lang")
    network = language.train_language_network(labelled_df, steps=100)
    unseen_texts = pa.array([generate_text(rng, 30), generate_text(rng, 30, "kuzwäjy")])
    assert (
        network.languages == ["aa", "bb"]
        and network.chances(unseen_texts).diagonal().min() > 0.95
    )


def test_batched_probabilities_match_reference_forward_pass():
    rng = np.random.default_rng(4)
    filters = [rng.normal(size=(width, 256, 2)) - 1 for width in (2, 3)]
    weights = rng.normal(size=(4, 3))
    biases = rng.normal(size=3)

    def conv_max_pool(window, kernel):
        starts = range(len(window) - len(kernel) + 1)
        return max(
            0,
            *(
                sum(tap[window[pos + n]] for n, tap in enumerate(kernel))
                for pos in starts
            ),
        )

    def reference_probabilities(text):
        data, totals = text.encode().lower(), np.zeros(3)
        for start in range(0, len(data), 124):
            window = (b"  " + data)[start : start + 128].ljust(128)
            pooled = [
                conv_max_pool(window, kernel[:, :, n])
                for kernel in filters
                for n in range(2)
            ]
            exp_logits = np.exp(pooled @ weights + biases)
            totals += (
                exp_logits
                / exp_logits.sum()
                * sum(byte > 127 or chr(byte).isalpha() for byte in window)
            )
        return totals / totals.sum()

    texts = ["Hi", generate_text(random.Random(5), 90, "aBcÄé1"), "x" * 124]
    actual = language.ByteCNN(list("abc"), filters, weights, biases).chances(
        pa.array(texts)
    )
    np.testing.assert_allclose(
        actual, [reference_probabilities(text) for text in texts], rtol=1e-12
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    filters = [rng.normal(size=(width, 256, 2)) for width in (1, 3)]
    network = language.ByteCNN(
        list("abc"), filters, rng.normal(size=(4, 3)), np.zeros(3)
    )
    batch = rng.integers(256, size=(12, 5))
    labels = np.array([0, 1, 2, 0, 1])

    def compute_loss():
        return -np.log(
            network.classify(network.convolve(batch))[1][range(5), labels]
        ).mean()

    parameters = [*filters, network.weights, network.biases]
    for parameter, gradient in zip(parameters, network.gradients(batch, labels)):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=parameter.shape)
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_quality_accuracy_on_held_out_documents(setting):
    actual = collect_sorted_rows(jobs.document_quality(*setting))
    doc_ids = sort_rows(read_rows(setting[1], "documents", "doc_id"))
    assert [row[:2] for row in actual] == [
        (doc_id, is_held_out(doc_id, 4, 2)) for (doc_id,) in doc_ids
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in actual
    )
    labels = set(read_rows(setting[1], "labels", "doc_id", "quality"))
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, held_out, _, predicted in actual
            if held_out and (doc_id, label) in labels
        ]
        assert sum(correct) >= 0.9 * len(correct)


def test_predictions_ignore_held_out_labels_and_unrelated_columns(
    spark, odd_corpus, tmp_path
):
    tables = make_edge_case_tables()
    labels = [
        (doc_id, 0 if is_held_out(doc_id, 4, 2) else label, 1)
        for doc_id, label, _ in tables["labels"]
    ]
    docs = [
        (doc_id, text, "zz" if is_held_out(doc_id, 3, 1) else lang, "other", 0)
        for doc_id, text, lang, *_ in reversed(tables["documents"])
    ]
    modified_corpus = write_corpus(tmp_path, documents=docs, labels=labels)
    for job in (jobs.document_quality, jobs.document_languages):
        expected = [
            pytest.approx(row) for row in collect_sorted_rows(job(spark, odd_corpus))
        ]
        assert collect_sorted_rows(job(spark, modified_corpus)) == expected


def test_pairwise_interaction_learns_xor():
    features = np.random.default_rng(3).uniform(size=(6000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def fit_and_evaluate(num_pairs):
        model = fit_additive_model(features[:4000], labels[:4000], pairs=num_pairs)
        return model, ((model.chances(features[4000:]) > 0.5) == labels[4000:]).mean()

    (pairwise_model, accuracy), (_, baseline_accuracy) = fit_and_evaluate(
        1
    ), fit_and_evaluate(0)
    assert (
        (1, 3) in pairwise_model.tables and accuracy > 0.97 and baseline_accuracy < 0.6
    )


def test_lookup_tables_match_reference_boosted_trees():
    rng = np.random.default_rng(6)
    features = rng.integers(4, size=(400, 2)).astype(float)
    x1, x2 = features.T
    labels = (rng.random(400) < 0.1 + 0.1 * x1 + 0.5 * ((x1 > 1) ^ (x2 > 0))) * 1
    logits = np.full(400, math.log((labels.sum() + 0.5) / (400.5 - labels.sum())))

    def enumerate_splits(mask, columns):
        """Return every partitioning of the masked rows that splits each column once."""
        if not columns:
            return [[mask]]
        left_masks = [columns[0] <= threshold for threshold in range(3)]
        subsplits = enumerate_splits(mask, columns[1:])
        return [
            [leaf & side for leaf in leaves for side in (left, ~left)]
            for left in left_masks
            for leaves in subsplits
        ]

    def fit_predict_tree(mask, columns, max_depth, probs):
        def leaf_value(leaf):
            return (labels - probs)[leaf].sum() / (
                (probs * (1 - probs))[leaf].sum() + 1
            )

        def split_score(leaves):
            return sum(
                leaf_value(leaf) * (labels - probs)[leaf].sum() for leaf in leaves
            )

        leaves = max(enumerate_splits(mask, columns), key=split_score)
        if max_depth and split_score(leaves) - split_score(
            [mask]
        ) > additive_model.MIN_GAIN * (len(leaves) - 1):
            return sum(
                fit_predict_tree(leaf, columns, max_depth - 1, probs) for leaf in leaves
            )
        return leaf_value(mask) * mask

    for columns in [[x1], [x2]] * 3 + [[x1, x2]] * 3:
        logits += 0.1 * fit_predict_tree(
            x1 >= 0, columns, 2 // len(columns), 1 / (1 + np.exp(-logits))
        )
    model = fit_additive_model(features, labels, cycles=3, pairs=1)
    np.testing.assert_allclose(
        model.chances(features), 1 / (1 + np.exp(-logits)), rtol=1e-12
    )


def test_empty_training_set_predicts_one_half():
    model = fit_additive_model(np.zeros((0, len(quality.FEATURES))), np.zeros(0))
    assert model.chances(
        quality.extract_text_features(pa.array(["", "text"]))
    ).tolist() == [0.5, 0.5]


def test_text_features_match_hand_computed_values():
    row = quality.extract_text_features(
        pa.array(["go go", "Go go now\nGo go now\nstop!"])
    )[1]
    expected = {
        "capitals": 2 / 25,
        "outbursts": 1 / 25,
        "short_words": 6 / 7,
        "repeated_words": 4 / 7,
        "top_words": 3 / 7,
        "echoed_words": 2 / 7,
        "repeated_lines": 1 / 3,
    }
    assert {
        name: row[quality.FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_sampling_respects_size_limit_and_keeps_rare_labels(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 30, 'rare', 'common') AS label")
    assert 150 < bounded_sample(df, 200).count() <= 200
    counts = dict(balanced_sample(df, "label", 200).groupBy("label").count().collect())
    assert counts["rare"] == 30 and 60 < counts["common"] < 140
