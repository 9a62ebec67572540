"""Cohort and stay operators on small built tables, odd rows included.

All patients, stays, codes and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortflow.operators import cohort as co
from cohortflow.operators import stays as st
from cohortflow.sources.tables import SCHEMAS

T0 = dt.datetime(2100, 1, 1)


def table(spark, name, rows, cols):
    """A raw table with the declared schema; unlisted columns are NULL."""
    schema = SCHEMAS[name]
    full = [tuple(dict(zip(cols, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def patients(spark, rows):
    return table(spark, "patients", rows, ["row_id", "subject_id", "gender", "dob", "dod",
                                           "expire_flag"])


def test_index_dates(spark):
    pts = patients(spark, [
        (1, 10, "M", T0, "2100-03-01 10:00:00", 1),   # died: dod minus 30 days, time kept
        (2, 20, "F", T0, None, 0),                     # survivor without chart events
        (3, 30, "F", T0, None, 0),                     # survivor with chart events
        (4, 40, "M", T0, "2100-03-01", 1),             # date only means midnight
        (5, 50, "M", T0, "", 1),                        # empty death text
        (6, 60, "M", T0, "2100-03-01", None),          # unknown flag
        (7, 30, "F", T0, None, 0),                     # second row of subject 30
    ])
    charts = table(spark, "chartevents", [
        (1, 30, dt.datetime(2100, 5, 1)), (2, 30, dt.datetime(2100, 6, 1)), (3, 30, None),
        (4, 10, dt.datetime(2100, 9, 9)), (5, None, dt.datetime(2101, 1, 1)),
    ], ["row_id", "subject_id", "charttime"])
    got = {r.row_id: r.index_date for r in co.index_date(pts, charts).collect()}
    assert got == {1: dt.datetime(2100, 1, 30, 10), 2: None, 3: dt.datetime(2100, 6, 1),
                   4: dt.datetime(2100, 1, 30), 5: None, 6: None, 7: dt.datetime(2100, 6, 1)}
    last = {r.row_id: r.last_charttime for r in co.last_chart_time(pts, charts).collect()}
    assert last == {3: dt.datetime(2100, 6, 1), 7: dt.datetime(2100, 6, 1)}


def test_observation_window_ends(spark):
    idx = dt.datetime(2110, 1, 1, 12)
    lo = idx - dt.timedelta(days=2000)
    indexed = spark.createDataFrame([(1, 10, idx), (2, 20, None)],
                                    "row_id long, subject_id long, index_date timestamp_ntz")
    second = dt.timedelta(seconds=1)
    adm = table(spark, "admissions", [
        (1, 10, 100, idx), (2, 10, 101, lo), (3, 10, 102, idx + second),
        (4, 10, 103, lo - second), (5, 20, 104, idx), (6, None, 105, idx), (7, 10, 106, None),
        (8, 30, 107, idx),
    ], ["row_id", "subject_id", "hadm_id", "admittime"])
    kept = sorted(r.row_id for r in co.observation_window(adm, indexed).collect())
    assert kept == [1, 2]
    removed = {r.row_id: r.reason for r in co.removed_admissions(adm, indexed).collect()}
    assert removed == {3: "outside_window", 4: "outside_window", 5: "no_index_date",
                       6: "no_index_date", 7: "no_index_date", 8: "no_index_date"}


def test_cohort_drops_newborns_and_stayless_patients(spark):
    pts = patients(spark, [
        (1, 10, "M", dt.datetime(2050, 1, 1), None, 0),   # adult
        (2, 20, "F", dt.datetime(2099, 12, 1), None, 0),  # newborn at first stay
        (3, 30, "F", dt.datetime(2050, 1, 1), None, 0),   # no stay at all
        (4, 40, "m", None, None, 0),                       # no birth date: middle band
    ])
    adm = table(spark, "admissions", [(1, 10, 100, T0), (2, 20, 200, T0), (3, 40, 400, T0)],
                ["row_id", "subject_id", "hadm_id", "admittime"])
    charts = table(spark, "chartevents", [(1, 10, T0 + dt.timedelta(days=3))],
                   ["row_id", "subject_id", "charttime"])
    rows = {r.row_id: r for r in co.cohort_patients(pts, adm, charts).collect()}
    assert sorted(rows) == [1, 4]
    assert rows[1].age_group == "40-60" and rows[1].first_admittime == T0
    assert rows[4].age_group == "middle" and rows[4].age_group_indicator == 0
    assert rows[4].gender_indicator == 1 and rows[4].first_admittime is None
    hist = {r.age_group: r.patients for r in co.age_group_histogram(pts, adm).collect()}
    assert hist == {"40-60": 1, "neonate": 1, None: 1, "middle": 1}


def _stay_tables(spark):
    idx = dt.datetime(2110, 1, 1)
    cohort = spark.createDataFrame([(1, 10, idx), (2, 10, idx), (3, 20, idx)],
                                   "row_id long, subject_id long, index_date timestamp_ntz")
    win = table(spark, "admissions", [(1, 10, 100, idx), (2, 20, 200, idx), (3, 20, 201, idx)],
                ["row_id", "subject_id", "hadm_id", "admittime"])
    dx = table(spark, "diagnoses_icd", [
        (1, 10, 100, "99591"), (2, 10, 100, "78552"), (3, 20, 200, "99592"),
        (4, 20, 201, "4019"), (5, 20, None, "99591")],
        ["row_id", "subject_id", "hadm_id", "icd9_code"])
    proc = table(spark, "procedures_icd", [
        (1, 10, 100, "3893"), (2, 10, 100, "3893"), (3, 20, 200, "9904"),
        (4, 20, 201, "9904"), (5, 20, 200, None), (6, 99, 100, "3893")],
        ["row_id", "subject_id", "hadm_id", "icd9_code"])
    return cohort, win, dx, proc


def brute_force_counts(cohort, win, dx, proc, fan_out=True):
    """Count the four-way join combinations in plain Python."""
    from collections import Counter
    cnt = Counter()
    sepsis = [d for d in dx.collect() if d.icd9_code in ("78552", "99591", "99592")]
    for c in cohort.collect():
        for a in win.collect():
            if a.subject_id != c.subject_id or a.hadm_id is None:
                continue
            n = sum(1 for d in sepsis if d.hadm_id == a.hadm_id)
            n = n if fan_out else min(n, 1)
            for p in proc.collect():
                if p.hadm_id == a.hadm_id:
                    cnt[(p.subject_id, p.icd9_code)] += n
    return {k: v for k, v in cnt.items() if v}


def test_procedure_counts_fan_out_and_once(spark):
    cohort, win, dx, proc = _stay_tables(spark)
    got = {(r.subject_id, r.icd9_code): r.featurecount
           for r in st.cohort_procedure_counts(cohort, win, dx, proc).collect()}
    assert got == brute_force_counts(cohort, win, dx, proc)
    # Two cohort rows of subject 10, two sepsis codes in stay 100, two procedure rows.
    assert got[(10, "3893")] == 8 and got[(20, None)] == 1
    once = {(r.subject_id, r.icd9_code): r.featurecount
            for r in st.cohort_procedure_counts(cohort, win, dx, proc, fan_out=False).collect()}
    assert once == brute_force_counts(cohort, win, dx, proc, fan_out=False)
    assert once[(10, "3893")] == 4
    by_stay = st.procedures_by_admission(cohort, win, dx, proc)
    summed = by_stay.groupBy("subject_id", "icd9_code").agg(F.sum("featurecount").alias("n"))
    assert {(r.subject_id, r.icd9_code): r.n for r in summed.collect()} == got


def test_cohort_labs_repeat_for_each_combination(spark):
    cohort, win, dx, _ = _stay_tables(spark)
    labs = spark.createDataFrame(
        [(1, 10, " 100 ", 5, 0.5), (2, 20, "200", 6, None), (3, 20, "", 6, 1.0),
         (4, 20, "abc", 6, 1.0), (5, 10, None, 5, 1.0), (6, 20, "201", 7, 1.0)],
        "row_id long, subject_id long, hadm_id string, itemid long, featurevalue double")
    rows = st.cohort_labs(cohort, win, dx, labs).collect()
    counts = {}
    for r in rows:
        counts[r.lab_row_id] = counts.get(r.lab_row_id, 0) + 1
    # Lab 1: 2 cohort rows x 2 sepsis rows; lab 2: 1 x 1; stay 201 has no sepsis code.
    assert counts == {1: 4, 2: 1}


def test_sepsis_and_other_counts_overlap(spark):
    pts = patients(spark, [(1, 10, "M", T0, None, 0), (2, 20, "F", T0, None, 0)])
    adm = table(spark, "admissions", [(1, 10, 100, T0), (2, 20, 200, T0)],
                ["row_id", "subject_id", "hadm_id", "admittime"])
    dx = table(spark, "diagnoses_icd", [(1, 10, 100, "99591"), (2, 10, 100, "4019"),
                                        (3, 20, 200, None)],
               ["row_id", "subject_id", "hadm_id", "icd9_code"])
    sepsis = co.diagnosed_patient_count(pts, adm, dx).first().patients
    other = co.diagnosed_patient_count(pts, adm, dx, negate=True).first().patients
    approx = co.diagnosed_patient_count(pts, adm, dx, approximate=True).first().patients
    assert (sepsis, other, approx) == (1, 1, 1)
    assert co.code_row_count(dx).first().rows == 1
