"""Metrics, ROC curve, area and error against hand-worked and brute-force values."""

from __future__ import annotations

import random

import pytest

from cohortflow.operators import evaluation as ev
from cohortflow.operators.ordering import running_sums


def scored(spark, rows):
    return spark.createDataFrame(rows, "label double, score double, prediction double")


def confusion(spark):
    # 3 true positives, 1 false negative, 2 false positives, 4 true negatives.
    rows = ([(1.0, 0.9, 1.0)] * 3 + [(1.0, 0.2, 0.0)] + [(0.0, 0.8, 1.0)] * 2
            + [(0.0, 0.1, 0.0)] * 4)
    return scored(spark, rows)


def test_accuracy_metrics(spark):
    r = ev.classification_metrics(confusion(spark)).first()
    assert r.examples == 10
    assert r.precision == r.recall == r.f_measure == r.accuracy == pytest.approx(0.7)


def test_hard_auc_and_mse(spark):
    df = confusion(spark)
    r = ev.area_under_roc(df).first()
    assert r.auc_hard == pytest.approx(17 / 24)
    assert ev.mean_squared_error(df).first().mse == pytest.approx(0.3)


def brute_force_auc(rows):
    pos = [s for y, s, _ in rows if y == 1.0]
    neg = [s for y, s, _ in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_and_curve_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(float(rng.random() < 0.4), round(rng.random(), 2), 0.0) for _ in range(600)]
    df = scored(spark, rows)
    assert ev.area_under_roc_column(df).first().auc == pytest.approx(brute_force_auc(rows))
    curve = sorted(ev.roc_curve(df).collect(), key=lambda r: r.point)
    assert (curve[0].fpr, curve[0].tpr) == (0.0, 0.0)
    assert (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
    thresholds = sorted({s for _, s, _ in rows}, reverse=True)
    assert [r.threshold for r in curve[1:-1]] == thresholds
    P = sum(1 for y, _, _ in rows if y == 1.0)
    N = len(rows) - P
    for r in curve[1:-1]:
        assert r.tpr == pytest.approx(sum(1 for y, s, _ in rows if y == 1 and s >= r.threshold) / P)
        assert r.fpr == pytest.approx(sum(1 for y, s, _ in rows if y == 0 and s >= r.threshold) / N)


def test_single_class_gives_null_area_and_no_curve(spark):
    df = scored(spark, [(1.0, 0.3, 1.0), (1.0, 0.6, 1.0)])
    assert ev.area_under_roc(df).first().auc is None
    assert ev.roc_curve(df).count() == 0


def test_running_sums_across_ranges(spark):
    rows = [(float(i), i % 5) for i in range(1000)]
    df = spark.createDataFrame(rows, "k double, v long")
    got = {r.k: r.cum_v for r in running_sums(df, "k", ["v"], num_partitions=11).collect()}
    acc, want = 0, {}
    for k, v in rows:
        acc += v
        want[k] = acc
    assert got == want
    before = {r.k: r.cum_v for r in running_sums(df, "k", ["v"], descending=True,
                                                 inclusive=False, num_partitions=7).collect()}
    assert before[999.0] == 0 and before[0.0] == sum(v for _, v in rows) - 0


def test_report_rows(spark):
    df = confusion(spark)
    cls = ev.classification_metrics(df)
    rep = ev.metrics_report("m", {"precision": cls.select("precision"),
                                  "mean_squared_error": ev.mean_squared_error(df)})
    got = {(r.model, r.metric): r.value for r in rep.collect()}
    assert got == {("m", "precision"): pytest.approx(0.7), ("m", "mean_squared_error"): pytest.approx(0.3)}
