"""Dose and lab normalization, unit maxima and manual corrections.

All drug orders, lab results and corrections here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortflow.operators import measurements as me


def rx_rows(spark, rows):
    return spark.createDataFrame(
        rows, "row_id long, subject_id long, hadm_id long, drug string, form_val_disp string, "
              "form_unit_disp string")


def test_unit_maxima_merge_case_and_spaces(spark):
    rx = rx_rows(spark, [(1, 1, 1, "a", "9", "ml"), (2, 1, 1, "a", "100", "mL"),
                         (3, 1, 1, "a", "1-2", "ml "), (4, 1, 1, "a", "abc", "TAB")])
    assert {r.unit: r.max_dose for r in me.dose_unit_max(rx).collect()} == {"ml": 100.0}
    legacy = {r.unit: r.max_dose for r in me.dose_unit_max(rx, legacy=True).collect()}
    assert legacy == {"ml": 9.0}


def test_dose_normalization_edges(spark):
    rx = rx_rows(spark, [
        (1, 1, 1, "a", "4", None),       # no unit: stays unscaled
        (2, 1, 1, "a", "0", "EA"),       # unit whose maximum is 0
        (3, 1, 1, "a", "50", "mg"), (4, 1, 1, "a", "100", "MG"),
        (5, 1, 1, "a", ".", "mg"),       # not a number: removed
    ])
    got = {r.row_id: r.featurevalue for r in me.normalize_doses(rx).collect()}
    assert got == {1: 4.0, 2: 0.0, 3: 0.5, 4: 1.0}
    kept = {r.row_id: r.featurevalue for r in me.normalize_doses(rx, keep_missing=True).collect()}
    assert kept[5] is None and len(kept) == 5


def test_legacy_doses_round_to_six_places(spark):
    rx = rx_rows(spark, [(1, 1, 1, "a", "1.25", "ml"), (2, 1, 1, "a", "7", "ml"),
                         (3, 1, 1, "a", "5.", "ml")])
    got = {r.row_id: r.featurevalue for r in me.normalize_doses(rx, legacy=True).collect()}
    # Text maximum is '7'; 1.25 reads as 0.25.
    assert got == {1: pytest.approx(round(0.25 / 7, 6), abs=0), 2: 1.0}


def test_lab_normalization_edges(spark):
    labs = spark.createDataFrame(
        [(1, 1, "1", 5, 4.0, None), (2, 1, "1", 5, 0.0, "zero"), (3, 1, "1", 5, 25.0, "mg/dL"),
         (4, 1, "1", 6, 50.0, "MG/DL"), (5, 1, "1", 6, None, "mg/dL")],
        "row_id long, subject_id long, hadm_id string, itemid long, valuenum double, valueuom string")
    maxima = {r.unit: r.max_value for r in me.lab_unit_max(labs).collect()}
    assert maxima == {None: 4.0, "zero": 0.0, "mg/dl": 50.0}
    got = {r.row_id: r.featurevalue for r in me.normalize_labs(labs).collect()}
    assert got == {1: None, 2: None, 3: 0.5, 4: 1.0, 5: None}


def test_corrections_latest_wins(spark):
    doses = spark.createDataFrame(
        [(1, 1, 1, "a", 0.5), (2, 1, 1, "a", None), (3, 1, 1, "a", 0.3), (4, 1, 1, "a", None)],
        "row_id long, subject_id long, hadm_id long, drug string, featurevalue double")
    t1, t2 = dt.datetime(2100, 1, 1), dt.datetime(2100, 2, 1)
    fixes = spark.createDataFrame(
        [(1, 0.9, t1, "typo"), (1, 0.7, t2, "Typo "), (1, 0.8, t2, None),  # tie: largest wins
         (2, 0.2, t1, "x"), (2, 0.2, t1, "x"),                                # delivered twice
         (3, None, t2, "x"),                                                  # no value: ignored
         (99, 1.0, t1, "x")],                                                 # unknown order
        "row_id long, featurevalue double, noted_at timestamp_ntz, reason string")
    got = {r.row_id: (r.featurevalue, r.corrected)
           for r in me.apply_dose_corrections(doses, fixes).collect()}
    assert got == {1: (0.8, True), 2: (0.2, True), 3: (0.3, False)}
