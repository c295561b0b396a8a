"""Tests for the quality and toxicity classifiers. All low-quality and toxic texts are synthetic."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from pytest import approx

from agelens.llm import jobs
from agelens.llm.quality import TreeSettings, boost_trees, fit_quality_model
from agelens.llm.tables import read_table, read_training_labels
from agelens.llm.text_statistics import STATISTICS, text_statistics
from agelens.llm.toxicity import (
    FactorizationMachineSettings,
    drop_toxic,
    fit_toxicity_model,
)
from agelens.llm.training import logistic, sample_training_rows
from agelens.operators.small_tables import create_small_table
from tests.llm.corpora import (
    assert_rows_pass_through,
    make_documents,
    edge_case_documents,
    random_text,
)


def make_labels(spark, rows):
    return create_small_table(spark, rows, "doc_id long, label int")


def test_text_statistics_match_hand_computed_values(spark):
    (stats,) = (
        make_documents(spark, [(0, "GO GO GO GO\n\nso 42 é.\nso 42 é.")])
        .select(text_statistics("text"))
        .first()
    )
    expected = {
        "byte_cnt": 32,
        "upper_case_share": 8 / 32,
        "non_ascii_share": 4 / 32,
        "word_cnt": 10,
        "mean_word_length": 2,
        "letterless_word_share": 0.2,
        "capitals_word_share": 0.4,
        "repeated_word_share": 0.6,
        "top_word_share": 0.4,
        "doubled_word_share": 0.3,
        "repeated_trigram_share": 2 / 8,
        "line_cnt": 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: stats[STATISTICS.index(name)] for name in expected} == approx(
        expected
    )


def test_decision_stump_split_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    rows = rng.integers(200, size=(900, 3)).astype(np.float32)
    labels = ((rows[:, 1] < 77) ^ (rng.random(900) < 0.2)).astype(int)
    model = boost_trees(rows, labels, TreeSettings(tree_cnt=1, depth=1, l2=1e-9))

    def squared_error(is_left):
        return sum(labels[mask].var() * mask.sum() for mask in (is_left, ~is_left))

    min_error = min(
        squared_error(column <= threshold)
        for column in rows.T
        for threshold in np.unique(column)[:-1]
    )
    assert (
        squared_error(rows[:, model.features[0, 0]] <= model.thresholds[0, 0])
        == min_error
    )


def test_flattened_trees_learn_interaction_and_match_tree_traversal():
    rows = np.random.default_rng(1).normal(size=(3_000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(int)
    model = boost_trees(rows[:2_000], labels[:2_000])
    assert np.mean((model.probabilities(rows[2_000:]) >= 0.5) == labels[2_000:]) > 0.98

    def get_leaf_value(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = np.array(
        [
            model.prior + sum(get_leaf_value(row, *tree) for tree in trees)
            for row in rows[:40]
        ]
    )
    assert model.probabilities(rows[:40]) == approx(logistic(margins))


def test_latent_factors_learn_term_interaction_that_linear_weights_cannot(spark):
    rng = random.Random(2)
    phrase_labels = {
        "vermin neighbours": 1,
        "vermin cellar": 0,
        "paint neighbours": 0,
        "paint cellar": 1,
    }
    phrases = rng.choices(list(phrase_labels), k=1_500)
    texts = [f" {random_text(rng, 10)} ".join(phrase.split()) for phrase in phrases]
    y_true = np.array([phrase_labels[phrase] for phrase in phrases])
    docs = make_documents(spark, enumerate(texts))
    labels = make_labels(spark, enumerate(y_true[:1_000].tolist()))

    def accuracy(settings: FactorizationMachineSettings) -> float:
        scores = (
            fit_toxicity_model(docs, labels, settings)
            .probabilities(pa.array(texts[1_000:]))
            .to_numpy()
        )
        return np.mean((scores >= 0.7) == y_true[1_000:])

    settings = FactorizationMachineSettings()
    assert (
        accuracy(settings) > 0.95 and accuracy(replace(settings, factor_cnt=0)) < 0.65
    )


def test_detects_toxic_term_in_long_text_and_spelling_variants(spark):
    rng = random.Random(3)
    texts = [
        f"{random_text(rng, 30)} {'nitwit' * (n % 5 == 0)} {random_text(rng, 30)}"
        for n in range(400)
    ]
    labels = make_labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    model = fit_toxicity_model(make_documents(spark, enumerate(texts)), labels)
    long_text = random_text(rng, 20_000)
    unseen_docs = make_documents(
        spark,
        enumerate(
            [
                long_text,
                f"{long_text} nitwit",
                "“NITWIT!”",
                "nitwits",
                random_text(rng, 5),
                None,
            ]
        ),
    )
    assert {row.doc_id for row in drop_toxic(unseen_docs, model).collect()} == {0, 4, 5}


def test_toxicity_model_learns_large_lexicon(spark):
    # The toxic terms are synthetic strings of random consonants.
    rng = random.Random(4)
    toxic_terms = [
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(2_000)
    ]
    texts = [f"{random_text(rng, 3)} {term}" for term in toxic_terms * 6] + [
        random_text(rng, 4) for _ in range(24_000)
    ]
    labels = make_labels(spark, [(n, int(n < 12_000)) for n in range(len(texts))])
    model = fit_toxicity_model(make_documents(spark, enumerate(texts)), labels)
    toxic_scores = model.probabilities(
        pa.array([f"{term} {random_text(rng, 3)}" for term in toxic_terms])
    ).to_numpy()
    clean_scores = model.probabilities(
        pa.array([random_text(rng, 4) for _ in toxic_terms])
    ).to_numpy()
    assert np.mean(toxic_scores >= 0.7) > 0.98 and np.mean(clean_scores >= 0.7) < 0.01


def test_learns_term_interaction_among_many_more_frequent_terms(spark):
    rng = random.Random(5)
    frequent_terms = [f"w{n}" for n in range(200)]
    phrase_labels = {
        "vermin neighbours": 1,
        "vermin cellar": 0,
        "paint neighbours": 0,
        "paint cellar": 1,
    }
    phrases = list(phrase_labels) * 1_000
    texts = [
        " ".join([phrase, *rng.sample(frequent_terms, 160), random_text(rng, 10)])
        for phrase in phrases
    ]
    y_true = np.array([phrase_labels[phrase] for phrase in phrases])
    model = fit_toxicity_model(
        make_documents(spark, enumerate(texts)),
        make_labels(spark, enumerate(y_true[:3_600].tolist())),
    )
    assert (
        np.mean(
            (model.probabilities(pa.array(texts[3_600:])).to_numpy() >= 0.7)
            == y_true[3_600:]
        )
        > 0.95
    )


def test_toxicity_training_sample_is_not_collected_to_driver(spark, monkeypatch):
    def forbid_features_column(collect_method):
        def wrapper(df, *args):
            assert "features" not in df.columns
            return collect_method(df, *args)

        return wrapper

    docs = make_documents(spark, enumerate(["kind words", "vile words"] * 100))
    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(
            type(docs), name, forbid_features_column(getattr(type(docs), name))
        )
    model = fit_toxicity_model(
        docs, make_labels(spark, [(n, n % 2) for n in range(200)])
    )
    assert (
        model.probabilities(pa.array(["kind", "vile"])).to_numpy() >= 0.7
    ).tolist() == [False, True]


def test_training_sample_is_bounded_deterministic_and_ignores_invalid_labels(spark):
    docs = make_documents(
        spark, [(n, "text") for n in range(500)] + [(0, "again"), (None, "nameless")]
    )
    labels = make_labels(spark, [(n, n % 2) for n in range(900)])
    sample_a, sample_b = (
        sample_training_rows(df, labels, length("text"), 50)
        for df in (docs, docs.repartition(7))
    )
    assert sample_a.count() == 50 and sorted(sample_a.collect()) == sorted(
        sample_b.collect()
    )
    edge_case_labels = make_labels(
        spark, [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (999, 1)]
    )
    assert sample_training_rows(
        docs, edge_case_labels, length("text"), 50
    ).collect() == [(0, 1, 4)]


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_edge_case_scores_are_valid_and_equal_for_identical_texts(spark, fit):
    docs = edge_case_documents(spark)
    model = fit(
        docs,
        make_labels(
            spark,
            [(1, 1), (1, 0), (-(2**63), 0), (4, None), (5, 1), (6, 1), (7, 0), (8, 0)],
        ),
    )
    rows = assert_rows_pass_through(docs.withColumn("score", model.score("text")))
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scores_default_to_one_half_without_labels(spark, fit):
    model = fit(make_documents(spark, []), make_labels(spark, []))
    assert make_documents(spark, [(0, "text"), (1, None)]).select(
        model.score("text")
    ).collect() == [(0.5,), (0.5,)]
    assert make_documents(spark, []).select(model.score("text")).collect() == []


@pytest.mark.parametrize(
    "job, column, threshold",
    [(jobs.quality_scores, "quality", 0.5), (jobs.toxicity_scores, "toxic", 0.7)],
)
def test_jobs_are_accurate_on_held_out_documents(
    spark, sample_dir, job, column, threshold
):
    scores = job(spark, sample_dir).toPandas()
    assert len(scores) == read_table(spark, sample_dir, "documents").count()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= threshold)).all()
    eval_pdf = scores[scores.held_out].merge(
        read_table(spark, sample_dir, "labels").toPandas()
    )
    assert not set(eval_pdf.doc_id) & {
        row.doc_id for row in read_training_labels(spark, sample_dir, column).collect()
    }
    assert (eval_pdf.predicted == eval_pdf[column]).mean() > 0.95
