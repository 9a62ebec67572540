"""Courses of treatment against direct calculations, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions

from cohortflow.operators import activity, linkage, matching, sequences, survival, timelines

DAY = dt.datetime(2101, 1, 1)
ORDERS = "row_id long, subject_id long, drug string, startdate timestamp_ntz, enddate timestamp_ntz"
LABS = "row_id long, subject_id long, itemid long, charttime timestamp_ntz, valuenum double"


def day(n, hours=0):
    return None if n is None else DAY + dt.timedelta(days=n, hours=hours)


@pytest.fixture(scope="module")
def orders():
    rng = random.Random(2)
    # Patient 1 has most of the rows.
    rows = [(k, rng.choice([1, 1, 1, 1, 2, 3]), rng.choice(["a", "b", "c ", "C", None]), day(rng.choice([None, *range(0, 200)])))
            for k in range(400)]
    return [(*row, row[3] and rng.choice([None, row[3] + dt.timedelta(days=rng.randint(-2, 40))])) for row in rows]


def test_latest_results_before_orders(spark, orders):
    rng = random.Random(3)
    labs = [(k, rng.choice([1, 1, 1, 2, None]), rng.choice([7, 7, 7, 8, None]), day(rng.choice([None, *range(-90, 210)]), rng.choice([0, 0, 5])),
             rng.choice([None, math.nan, math.inf, 1.0, 2.0, 3.0])) for k in range(500)]
    found = timelines.lab_values_before_orders(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(labs, LABS))
    expected = set()
    for row, subject, drug, start, _ in orders:
        for item in (7, 8):
            earlier = [(at, value) for _, s, i, at, value in labs
                       if s == subject and i == item and at and start and at < start and value is not None and math.isfinite(value)]
            if earlier:
                expected.add((row, subject, drug, start, item, *max(earlier)))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and expected


def test_tasks_look_up_few_rows_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(timelines, "TASK_ROWS", 500)
    orders = spark.createDataFrame([(k, k % 20, "a", day(k // 20 + 1), None) for k in range(800)], ORDERS)
    labs = spark.createDataFrame([(k, k % 20, k // 20, day(0), 1.0) for k in range(600)], LABS)
    found = timelines.lab_values_before_orders(orders, labs)
    sizes = [r["count"] for r in found.groupBy(functions.spark_partition_id()).count().collect()]
    assert sum(sizes) == 800 * 30 and max(sizes) <= 5 * 500


def test_only_rows_of_the_tables_are_shuffled(spark):
    def shuffled(plan):
        written = plan.metrics().get("shuffleRecordsWritten")
        return (written.get().value() if written.isDefined() else 0) + sum(shuffled(plan.children().apply(k)) for k in range(plan.children().size()))

    orders = spark.createDataFrame([(k, k % 20, "a", day(k // 20 + 1), None) for k in range(800)] * 2, ORDERS)
    labs = spark.createDataFrame([(k, k % 20, k // 20, day(0), 1.0) for k in range(600)], LABS)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = timelines.lab_values_before_orders(orders, labs)
        # Orders that come twice give their rows twice.
        assert len(found.collect()) == 2 * 800 * 30
        assert shuffled(found._jdf.queryExecution().executedPlan()) < 800 * 30 / 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_episodes_and_shared_days(spark, orders):
    episodes = timelines.drug_exposure_episodes(spark.createDataFrame(orders, ORDERS))
    taken: dict = {}
    for _, subject, drug, start, end in orders:
        if start and drug:
            days = taken.setdefault((subject, drug), set())
            days.update(start.date() + dt.timedelta(days=k) for k in range(max(0, (end - start).days if end else 0) + 1))
    rows = episodes.collect()
    for key, days in taken.items():
        own = sorted((r.start_date, r.end_date) for r in rows if (r.subject_id, r.drug) == key)
        assert {a + dt.timedelta(days=k) for a, b in own for k in range((b - a).days + 1)} == days
        assert all((later[0] - earlier[1]).days > 1 for earlier, later in zip(own, own[1:]))
    assert sum(r.orders for r in rows) == sum(bool(o[2] and o[3]) for o in orders)

    shared = {}
    for (one, a), (other, b) in product(taken, repeat=2):
        common = taken[one, a] & taken[other, b] if one == other and a < b else ()
        if common:
            patients, n = shared.get((a, b), (0, 0))
            shared[a, b] = patients + 1, n + len(common)
    for span in (1, 32):
        assert {(r.drug_a, r.drug_b): (r.patients, r.shared_days) for r in timelines.drugs_given_together(episodes, span).collect()} == shared


def test_frequent_drug_sequences(spark):
    rng = random.Random(4)
    orders = [(k, rng.randint(1, 8), rng.choice(["a", "b", "c", None]), day(rng.randint(0, 6)), None) for k in range(60)]
    days: dict = {}
    for _, subject, drug, start, _ in orders:
        if drug:
            days.setdefault(subject, {}).setdefault(start, set()).add(drug)

    def followed(path, starts):
        at = None
        for drug in path:
            at = min((d for d, drugs in starts.items() if drug in drugs and (at is None or d > at)), default=None)
            if at is None:
                return False
        return True

    counts = {path: sum(followed(path, starts) for starts in days.values()) for n in range(1, 8) for path in product("abc", repeat=n)}
    found = sequences.frequent_drug_sequences(spark.createDataFrame(orders, ORDERS), percent=50).collect()
    assert {tuple(r.drugs): r.patients for r in found} == {path: n for path, n in counts.items() if n >= max(2, len(days) / 2)}


def test_patients_on_a_path_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(sequences, "stored", lambda df: df.explain() or df.localCheckpoint())
    orders = spark.createDataFrame([(k, k % 5, "abc"[k % 3], day(k), None) for k in range(30)], ORDERS)
    assert not sequences.frequent_drug_sequences(orders, percent=90).isEmpty()
    plans = capsys.readouterr().out
    assert "SortMergeJoin [subject_id" in plans and "BroadcastHashJoin [subject_id" not in plans


def test_daily_summaries_count_patients_once(spark):
    labs = spark.createDataFrame([(k, k % 3000, 1, day(k % 50), 1.0) for k in range(9000)], LABS)
    orders = spark.createDataFrame([(k, k % 3000 + 1500, "a", day(k % 20), None) for k in range(6000)], ORDERS)
    year = {r.period: r for r in activity.active_patients(activity.daily_summaries(labs, orders)).where("period_start = '2101-01-01'").collect()}["year"]
    assert abs(year.tested - 3000) <= 150 and abs(year.treated - 3000) <= 150 and abs(year.tested_and_treated - 1500) <= 225


@pytest.mark.parametrize("people,span", [(60, 12), (200, 3000)])
def test_closest_pairs_are_matched_first(spark, people, span):
    rng = random.Random(people)
    ids = rng.sample(range(1000), people)
    rows = [(k, k + 5000, rng.random() < 0.4, rng.choice([0, 1, 1, None]), rng.choice([None, *[rng.randint(0, span)] * 9])) for k in ids]
    pairs = sorted((abs(a[4] - b[4]), a[0], b[0]) for a in rows for b in rows
                   if a[2] and not b[2] and None not in (a[3], a[4], b[4]) and a[3] == b[3] and abs(a[4] - b[4]) <= 365)
    expected, used = {row[0]: (None, None) for row in rows if row[2]}, set()
    for gap, case, control in pairs:
        if not used & {case, control}:
            used |= {case, control}
            expected[case] = control, gap
    frame = spark.createDataFrame(rows, "row_id long, subject_id long, is_case boolean, sex int, age int")
    assert {r.row_id: (r.control_row_id, r.age_gap_days) for r in matching.matched_controls(frame).collect()} == expected


def by_closest_pair(rows):
    """Row ids of cases and their controls: all pairs in order, each matched if both are free."""
    pairs = sorted((abs(a[4] - b[4]), a[0], b[0]) for a in rows if a[2] for b in rows if not b[2] and a[3] == b[3] and abs(a[4] - b[4]) <= 365)
    found, used = {}, set()
    for gap, case, control in pairs:
        if not used & {case, control}:
            used |= {case, control}
            found[case] = control, gap
    return found


@pytest.mark.parametrize("ages", [
    lambda k, rng: 2 * rng.randint(0, 20) + k % 2,  # cases and controls by turns, many on each day
    lambda k, rng: 1000 * rng.randint(-3, 40) + rng.choice([0, 200, 400, 600]) * (k % 2) + rng.randint(0, 9),
    lambda k, rng: 300 * rng.randint(0, 200) + 150 * (k % 2)])
def test_matching_takes_few_rounds(spark, monkeypatch, ages):
    rng, copies = random.Random(7), []
    monkeypatch.setattr(matching, "stored", lambda df: copies.append(1) or df.localCheckpoint())
    rows = [(row, row + 5000, k % 2 == 0, 1, ages(k, rng)) for k, row in enumerate(rng.sample(range(9000), 1200))]
    found = matching.matched_controls(spark.createDataFrame(rows, "row_id long, subject_id long, is_case boolean, sex int, age int")).collect()
    assert {r.row_id: (r.control_row_id, r.age_gap_days) for r in found if r.control_row_id is not None} == by_closest_pair(rows)
    assert len(found) == 600 and len(copies) <= 6


def test_cox_weights_maximise_the_likelihood(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(0, [2, 7, 2], (400, 3))
    length = np.ceil(rng.exponential(300 / np.exp(x @ [0.5, 0.2, 0.8])))
    died = (rng.random(400) < 0.7).astype(int)
    names = survival.COVARIATES
    rows = spark.createDataFrame([(int(t), int(d), *map(int, v)) for t, d, v in zip(length, died, x)],
                                 f"length int, died int, {', '.join(f'{n} int' for n in names)}")
    found = survival.cox_regression(rows).collect()

    def slope(weights):
        risk, total = np.exp(x @ weights), np.zeros(3)
        for k in np.flatnonzero(died):
            at_risk = length >= length[k]
            total += x[k] - risk[at_risk] @ x[at_risk] / risk[at_risk].sum()
        return total

    weights = np.array([r.weight for r in found])
    assert [r.covariate for r in found] == list(names) and np.abs(slope(weights)).max() < 1e-6
    curvature = np.array([(slope(weights - step) - slope(weights + step)) / 2e-4 for step in 1e-4 * np.eye(3)])
    assert np.allclose([r.standard_error for r in found], np.sqrt(np.diag(np.linalg.inv(curvature))), rtol=1e-3)
    assert np.allclose([r.hazard_ratio for r in found], np.exp(weights))
    # Time runs at another pace, but the order of deaths is the same.
    slower = survival.cox_regression(rows.withColumn("length", rows.length * 3)).collect()
    assert np.allclose([r.weight for r in slower], weights)


def test_planted_repeats_of_a_person_are_found(spark):
    rng = random.Random(5)
    born = dt.date(2030, 1, 1)

    def person(k):
        return [k, born + dt.timedelta(days=rng.randint(0, 20_000)), rng.choice([None, None, born + dt.timedelta(days=30_000 + rng.randint(0, 3000))]),
                rng.randint(0, 1), rng.choice("abc"), rng.choice("defgh"), rng.choice("ijklm")]

    rows, planted = [person(k) for k in range(1500)], set()
    for k, row in enumerate(rng.sample(rows, 100)):
        copy = [9000 + k, *row[1:]]
        if k % 4 == 0:
            copy[rng.choice([5, 6])] = None
        elif k % 10 == 1 and copy[1].day <= 12:
            copy[1] = dt.date(copy[1].year, copy[1].day, copy[1].month)
        rows.append(copy)
        planted.add((row[0], copy[0]))
    schema = "subject_id long, born date, died date, sex int, ethnicity string, language string, religion string"
    assert schema.replace(",", "").split()[2::2] == list(linkage.FIELDS)
    people = spark.createDataFrame(rows, schema)
    found = {(r.subject_a, r.subject_b) for r in linkage.same_person_links(people).collect()}
    assert len(found & planted) >= 0.9 * len(planted) and len(found & planted) >= 0.9 * len(found)
    assert linkage.same_person_links(people.where("subject_id < 9000")).count() <= 2
    assert linkage.same_person_links(people.limit(0)).isEmpty()
