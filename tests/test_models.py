"""Model and sketch jobs: invariants, since their outputs have no exact SQL.

The planted examples are made up for the tests; the rest reads the test tables.
"""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from compare import duck
from cohortflow.operators import models as mo
from cohortflow.plans import cohort, features, history, jobs, measurements, models


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    return {(r.subject_id, r.label): r.split
            for r in features.train_test_split(spark, medium_dir).collect()}


def test_split_is_disjoint_and_repeatable(spark, medium_dir, split):
    again = {(r.subject_id, r.label): r.split
             for r in mo.train_test_split(features.labelled_examples(spark, medium_dir)
                                          .repartition(5), 0.6, 11).collect()}
    assert again == split
    assert set(split.values()) == {"train", "test"}


def test_logistic_scores(spark, medium_dir, split):
    rows = models.logistic_model_scores(spark, medium_dir).collect()
    test_rows = {k for k, v in split.items() if v == "test"}
    assert {(r.subject_id, r.label) for r in rows} == test_rows
    for r in rows:
        assert 0.0 <= r.score <= 1.0
        assert r.prediction == (1.0 if r.score > 0.5 else 0.0)


def test_logistic_score_is_sigmoid_of_margin(spark, medium_dir):
    ex = models.stored_examples(spark, medium_dir)
    model = mo.fit_logistic(ex)
    out = model.transform(ex).select(
        "rawPrediction", "probability").collect()
    for r in out[:50]:
        margin = r.rawPrediction[1]
        assert r.probability[1] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-12)


def test_stored_model_scores_the_same(spark, medium_dir):
    first = {r.subject_id: r.score for r in models.logistic_model_scores(spark, medium_dir).collect()}
    again = {r.subject_id: r.score for r in models.model_store_rescore(spark, medium_dir).collect()}
    assert first.keys() == again.keys()
    assert all(abs(first[k] - again[k]) <= 1e-12 for k in first)


def test_forest_regressor(spark, medium_dir):
    rows = models.forest_regressor_scores(spark, medium_dir).collect()
    assert rows and all(0.0 <= r.prediction <= 1.0 for r in rows)
    ex = models.stored_examples(spark, medium_dir)
    train = mo.train_test_split(ex, 0.7, 11).where(F.col("split") == "train")
    forest = mo.fit_forest_regressor(train)
    assert forest.getNumTrees == 3
    assert all(t.depth <= 4 for t in forest.trees)
    assert all(t.numNodes <= 31 for t in forest.trees)


def test_forest_classifier_and_svm(spark, medium_dir, split):
    test_rows = {k for k, v in split.items() if v == "test"}
    rf = models.forest_classifier_scores(spark, medium_dir).collect()
    assert {(r.subject_id, r.label) for r in rf} == test_rows
    assert all(0.0 <= r.score <= 1.0 for r in rf)
    svm = models.linear_svm_scores(spark, medium_dir).collect()
    assert {(r.subject_id, r.label) for r in svm} == test_rows
    assert all(r.prediction == (1.0 if r.margin > 0 else 0.0) for r in svm)


def test_whole_run_metrics(spark, medium_dir, workdir):
    rows = {(r.model, r.metric): r.value
            for r in jobs.run_mortality_models(spark, medium_dir, workdir).collect()}
    assert set(rows) == {("logistic", "precision"), ("logistic", "recall"),
                         ("logistic", "f_measure"), ("logistic", "area_under_roc"),
                         ("forest", "mean_squared_error")}
    assert all(0.0 <= v <= 1.0 for v in rows.values())
    assert rows[("logistic", "precision")] == rows[("logistic", "recall")] \
        == rows[("logistic", "f_measure")]
    for sub in ("extracts/PATIENTS_X.csv", "features_libsvm", "logistic_model", "metrics"):
        assert (spark.sparkContext._jvm.java.io.File(f"{workdir}/{sub}").exists())


def test_rule_auc_beats_chance_on_age_signal(spark, medium_dir):
    auc = models.rule_area_under_roc(spark, medium_dir).first().auc
    assert auc > 0.5


def test_approximate_distinct_counts(spark, medium_dir):
    con = duck(medium_dir)
    exact = dict(con.execute(
        "SELECT itemid, count(DISTINCT subject_id) FROM labevents WHERE itemid IS NOT NULL "
        "GROUP BY itemid").fetchall())
    rows = measurements.distinct_patients_per_lab_item_approx(spark, medium_dir).collect()
    assert {r.itemid for r in rows} == set(exact)
    for r in rows:
        assert abs(r.patients - exact[r.itemid]) <= 0.05 * exact[r.itemid]
        assert 1 <= r.patients <= r.rows
    sepsis = con.execute(cohort.SEPSIS_PATIENT_COUNT_SQL).fetchone()[0]
    approx = cohort.sepsis_patient_count_approx(spark, medium_dir).first().patients
    assert abs(approx - sepsis) <= 0.05 * sepsis


def test_approximate_quantiles_rank_error(spark, medium_dir):
    con = duck(medium_dir)
    values = {}
    for item, v in con.execute(
            "SELECT itemid, valuenum FROM labevents WHERE valuenum IS NOT NULL").fetchall():
        values.setdefault(item, []).append(v)
    for r in measurements.lab_value_quantiles_approx(spark, medium_dir).collect():
        vs = sorted(values[r.itemid])
        n = len(vs)
        assert r.n == n and r.p25 <= r.p50 <= r.p75
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_rule_metrics_consistent(spark, medium_dir):
    m = models.rule_classification_metrics(spark, medium_dir).first()
    mse = models.rule_mean_squared_error(spark, medium_dir).first().mse
    assert mse == pytest.approx(1 - m.accuracy)


def planted_examples(spark, n=1200, width=6, seed=3):
    """Built examples where feature 0 drives the label and the rest is noise."""
    import random

    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.gauss(0, 1) for _ in range(width)]
        p = 1 / (1 + math.exp(-3 * x[0]))
        rows.append((i, 1.0 if rng.random() < p else 0.0, x))
    return spark.createDataFrame(rows, "subject_id long, label double, x array<double>") \
        .select("subject_id", "label", array_to_vector("x").alias("features"))


def held_out_auc(spark, scored, column):
    from cohortflow.operators import evaluation as ev

    return ev.area_under_roc_column(scored.withColumnRenamed(column, "score")).first().auc


def test_models_learn_a_planted_signal(spark):
    split = mo.train_test_split(planted_examples(spark), 0.6, 11)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    lr = mo.score_probability(mo.fit_logistic(train), test)
    assert held_out_auc(spark, lr, "score") > 0.8
    penalized = mo.score_or_constant(mo.fit_penalized_logistic(train), train, test)
    assert held_out_auc(spark, penalized, "score") > 0.8
    rf = mo.score_classifier(mo.fit_forest_classifier(train), test)
    assert held_out_auc(spark, rf, "score") > 0.75
    svm = mo.score_margin(mo.fit_linear_svm(train), test)
    assert held_out_auc(spark, svm, "margin") > 0.8
    reg = mo.score_regression(mo.fit_forest_regressor(train), test)
    assert held_out_auc(spark, reg, "prediction") > 0.75


def test_training_rows_with_one_label_or_none(spark):
    rows = planted_examples(spark, n=40)
    for train, want in ((rows.where("label = 1"), 1.0), (rows.limit(0), None)):
        model = mo.fit_penalized_logistic(train)
        assert model is None
        got = mo.score_or_constant(model, train, rows).collect()
        assert len(got) == 40 and {(r.score, r.prediction) for r in got} == {(want, want)}


def test_penalized_scores_and_sepsis_run(spark, medium_dir, workdir, split):
    rows = models.regularized_logistic_scores(spark, medium_dir).collect()
    assert {(r.subject_id, r.label) for r in rows} == {k for k, v in split.items() if v == "test"}
    scored = history.sepsis_mortality_run(spark, medium_dir, workdir).collect()
    matrix = spark.read.parquet(f"{workdir}/vectors").collect()
    assert {(r.row_id, r.subject_id, r.label) for r in scored} == {(r.row_id, r.subject_id, r.label) for r in matrix}
    assert all(0 <= r.score <= 1 and r.prediction == float(r.score > 0.5) for r in [*rows, *scored])
    assert len(spark.read.option("header", True).csv(f"{workdir}/metrics").collect()) == 4
