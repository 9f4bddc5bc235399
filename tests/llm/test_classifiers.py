"""Tests for the quality and toxicity factorisation machines. Insults and group names are made up."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.llm import toxicity
from tillcast.llm.classifier import SampleLimits, is_held_out
from tillcast.llm.factorization import FactorizationMachine, TrainingConfig
from tillcast.llm.quality import (
    fit_quality,
    filter_by_quality,
    extract_quality_features,
)
from tillcast.llm.queries import quality_scores, toxicity_scores
from tillcast.llm.toxicity import fit_toxicity, extract_toxicity_features
from tillcast.llm.words import TokenizedTexts
from tillcast.sources.tables import load


def labels(spark, rows):
    df = create_local_df(spark, rows, "doc_id long, quality int")
    return with_conflicting_columns(df.withColumn("toxic", F.col("quality")))


@pytest.fixture
def machine_and_rows(rng):
    features = extract_quality_features(
        pa.array([generate_prose(rng, n_words) for n_words in (0, 3, 9, 30)])
    )
    model = FactorizationMachine(
        features, np.array([0, 1, 1, 0]), TrainingConfig(steps=0, rank=3)
    )
    np_rng = np.random.default_rng(0)
    model.weights = np_rng.normal(size=model.weights.shape)
    model.factors = np_rng.normal(0, 0.2, model.factors.shape)
    return model, model.design.rows(features)


def test_log_odds_match_explicit_pairwise_interactions(machine_and_rows):
    model, rows = machine_and_rows
    for i, log_odds in enumerate(model.log_odds(rows)[0]):
        row = rows.take(np.array([i]))
        vectors = (model.factors[:, row.columns] * row.values).T
        interactions = sum(a @ b for a, b in combinations(vectors, 2))
        linear = model.bias[0] + model.weights[row.columns] @ row.values
        assert log_odds == pytest.approx(linear + interactions)


def test_gradients_match_finite_differences(machine_and_rows):
    (model, rows), y_true = machine_and_rows, np.array([0, 1, 1, 0])

    def loss():
        return np.logaddexp(0, (1 - 2 * y_true) * model.log_odds(rows)[0]).mean()

    param_groups = model.bias, model.weights, model.factors
    for params, gradient in zip(param_groups, model.loss_slopes(rows, y_true)):
        initial_loss = loss()
        step = 1e-7 * np.random.default_rng(1).normal(size=params.shape)
        params += step
        assert loss() - initial_loss == pytest.approx((gradient * step).sum(), rel=1e-3)


@pytest.mark.parametrize(
    "is_toxic, linear_can",
    [(np.logical_and, True), (np.equal, False)],
    ids=["both", "pairs only"],
)
def test_factors_learn_interactions_that_linear_model_misses(rng, is_toxic, linear_can):
    insults, groups = np.random.default_rng(0).random((2, 2000)) < 0.5
    texts = [
        f"{generate_prose(rng, 15)} {'snarfy' if insult else 'lovely'} {'zorbs' if group else 'weeds'}"
        for insult, group in zip(insults, groups)
    ]
    train, test = (
        extract_toxicity_features(pa.array(split))
        for split in (texts[:1500], texts[1500:])
    )
    y_true = is_toxic(insults, groups).astype(float)

    def accuracy(config):
        scores = FactorizationMachine(train, y_true[:1500], config).probabilities(test)
        return ((scores >= 0.5) == y_true[1500:]).mean()

    assert accuracy(toxicity.TRAINING_CONFIG) > 0.98
    assert (
        linear_can or accuracy(replace(toxicity.TRAINING_CONFIG, factor_rate=0)) < 0.8
    )


def test_repeated_word_or_stem_adds_one_term():
    texts = [
        "ox",
        "ox Ox",
        "ox ox ox",
        None,
        "snarfy",
        "snarfy snarl",
        "snarfy snarfy",
        "",
    ]
    terms = TokenizedTexts(pa.array(texts)).terms(stem_lengths=[4], mark_repeats=True)
    assert np.diff(terms.bounds).tolist() == [1, 2, 2, 0, 2, 4, 4, 0]
    assert (terms.hashes[1:] > terms.hashes[:-1]).all()


def test_dropout_preserves_statistics_and_expected_log_odds(machine_and_rows):
    model, rows = machine_and_rows
    copies = rows.take(np.repeat(np.arange(4), 5000))
    with_dropout = model.design.thinned(copies, 0.5, np.random.default_rng(0))
    n_statistics = np.diff(rows.bounds)[0]
    n_terms = [
        len(batch.columns) - 20_000 * n_statistics for batch in (copies, with_dropout)
    ]
    assert n_terms[1] == pytest.approx(n_terms[0] / 2, rel=0.02)
    means = model.log_odds(with_dropout)[0].reshape(4, -1).mean(axis=1)
    assert means == pytest.approx(model.log_odds(rows)[0], abs=3e-4)


def test_toxicity_model_distinguishes_repeated_insults_from_single_mention(rng):
    repeats = np.arange(1200) % 4
    texts = [generate_prose(rng, 40) + " snarfy" * count for count in repeats]
    train, test = (
        extract_toxicity_features(pa.array(split))
        for split in (texts[:1000], texts[1000:])
    )
    model = FactorizationMachine(
        train, 1.0 * (repeats[:1000] > 1), toxicity.TRAINING_CONFIG
    )
    assert ((model.probabilities(test) >= 0.5) == (repeats[1000:] > 1)).mean() > 0.95


def test_quality_score_uses_metadata_features(spark, rng):
    docs = documents(
        spark, [(doc_id, generate_prose(rng, 30)) for doc_id in range(600)]
    )
    source_col = F.when(F.col("doc_id") % 2 == 1, "library")
    model = fit_quality(
        docs, labels(spark, [(n, n % 2) for n in range(500)]), [source_col]
    )
    filtered_df = filter_by_quality(docs.filter("doc_id >= 500"), model)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id >= 500 AND doc_id % 2 = 1")
    )


def test_detects_insult_at_end_of_long_text(spark, rng):
    rows = [
        (n, generate_prose(rng, rng.choice([20, 200, 3000])) + " snarfy" * (n % 2))
        for n in range(300)
    ]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, [(n, n % 2) for n in range(300)])
    )
    long_text = generate_prose(rng, 50_000)
    scored_df = documents(spark, [(0, long_text), (1, long_text + " «Snarfy»")]).select(
        "doc_id", model.score()
    )
    assert [round(score) for _, score in collect_sorted_rows(scored_df)] == [0, 1]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_edge_case_scores_are_independent_of_partitioning(spark, fit):
    labels_df = labels(
        spark, [(1, 0), (3, 0), (5, None), (6, 1), (7, 1), (7, 0), (8, 5), (None, 1)]
    )
    results = []
    for n_partitions in (1, 4):
        docs = documents(spark, make_edge_case_rows(), n_partitions)
        model = fit(docs, labels_df, training=TrainingConfig(steps=20))
        results.append(collect_sorted_rows(docs.select("doc_id", model.score())))
    assert results[0] == results[1] and len(results[0]) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in results[0])
    assert dict(results[0])[1] == dict(results[0])[3]


def test_scores_default_to_one_half_with_empty_training_sample(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    labels_df = labels(spark, [(1, 1)])
    for model in (
        fit_quality(docs, labels(spark, [])),
        fit_quality(documents(spark, []), labels_df),
        fit_quality(docs, labels_df, sample=SampleLimits(max_bytes=10)),
    ):
        assert collect_sorted_rows(docs.select(model.score())) == [(0.5,), (0.5,)]


@pytest.mark.parametrize(
    "query, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_recall_is_high_for_both_classes(spark, query, label):
    sf_dir = get_test_data_dir("sf0.1")
    held_out_df = (
        query(spark, sf_dir)
        .filter("held_out")
        .join(load(spark, sf_dir, "labels"), "doc_id")
    )
    recall_df = held_out_df.groupBy(label).agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))
    )
    assert [recall > 0.85 for _, recall in recall_df.collect()] == [True, True]


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path, query):
    sf_dir = get_test_data_dir("sf0.001")
    metadata_overrides = {"lang": F.lit("x"), "source": F.lit("")}
    modified_docs = load(spark, sf_dir, "documents").withColumns(metadata_overrides)
    modified_docs.write.parquet(f"{tmp_path}/documents.parquet")
    held_out_flag = is_held_out(F.col("doc_id")).cast("int")
    flipped_labels = {
        name: F.col(name).bitwiseXOR(held_out_flag) for name in ("quality", "toxic")
    }
    load(spark, sf_dir, "labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, sf_dir)
    )
