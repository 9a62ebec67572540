"""Jobs over one small hospital, with every expected row worked out by hand.

The hospital is written as the raw tables and read by the jobs themselves.
All patients, stays, drugs and times are made up for the tests.

Patient 1 survives and is last charted on 2110-01-10, patient 2 dies on
2110-03-02 and so has the index date 2110-01-31, patient 3 is a newborn, and
patient 4 has no stay. Stay 10 of patient 1 lies before the window of 2,000
days, stay 12 after the index date.
"""

from __future__ import annotations

import datetime as dt

import pytest
from test_cohort import table

from cohortflow.plans import cohort, features, stays


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


HOSPITAL = {
    "patients": (["row_id", "subject_id", "gender", "dob", "dod", "expire_flag"], [
        (1, 1, "M", day("2060-01-01"), None, 0),
        (2, 2, "F", day("2035-06-01"), "2110-03-02", 1),
        (3, 3, "F", day("2109-12-31"), "soon", 0),
        (4, 4, "M", day("2050-01-01"), "", None)]),
    "admissions": (["row_id", "subject_id", "hadm_id", "admittime", "admission_type"], [
        (5, 1, 10, day("2100-01-01"), "ELECTIVE"), (6, 1, 11, day("2110-01-02"), "URGENT"),
        (7, 1, 12, day("2110-02-01"), None), (8, 2, 20, day("2110-01-31"), None),
        (9, 3, 30, day("2110-01-01"), None), (10, 2, 21, day("2109-12-01"), None)]),
    "chartevents": (["row_id", "subject_id", "charttime"], [
        (1, 1, day("2110-01-05")), (2, 1, day("2110-01-10")), (3, 3, day("2110-01-03"))]),
    "diagnoses_icd": (["row_id", "subject_id", "hadm_id", "icd9_code"], [
        (1, 1, 10, "99591"), (2, 1, 11, "99591"), (3, 1, 11, "78552"), (4, 1, 12, "99592"),
        (5, 2, 20, "4019"), (6, 2, 21, "99592"), (7, 3, 30, "99591"), (8, 2, None, "99591")]),
    "procedures_icd": (["row_id", "subject_id", "hadm_id", "icd9_code"], [
        (1, 1, 11, "3893"), (2, 1, 11, "0331"), (3, 2, 21, "0331"), (4, 2, 21, "9904"),
        (5, 2, 21, "9904"), (6, 2, 20, "5491"), (7, 1, 10, "5491"), (8, 2, 21, None)]),
    "labevents": (["row_id", "subject_id", "hadm_id", "itemid", "valuenum", "valueuom"], [
        (1, 1, "11", 500, 2.0, "mg"), (2, 1, "10", 500, 4.0, "mg"), (3, 2, "21", 501, 1.0, "mg"),
        (4, 2, "x", 501, 1.0, "mg"), (5, 2, "21", 502, None, "mg"), (6, 2, "20", 500, 3.0, "mg")]),
    "prescriptions": (["row_id", "subject_id", "hadm_id", "drug", "form_val_disp", "form_unit_disp"], [
        (1, 1, 11, "Heparin", "5", "mL"), (2, 1, 11, "Heparin", "5", "mL"), (3, 1, 11, "Heparin ", "10", "mL"),
        (4, 2, 21, "Insulin", "1-2", "mL"), (5, 2, 21, None, "5", "mL"), (6, 2, 20, "Insulin", "5", "mL")]),
}


@pytest.fixture(scope="module")
def hospital(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hospital"))
    for name, (columns, rows) in HOSPITAL.items():
        table(spark, name, rows, columns).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_first_admission_ignores_stays_outside_the_window(spark, hospital):
    assert rows_of(cohort.first_admission(spark, hospital), "row_id", "first_admittime") == [
        (1, day("2110-01-02")), (2, day("2109-12-01")), (3, day("2110-01-01"))]


def test_first_admit_age_is_over_all_stays(spark, hospital):
    # 14,610, 27,211 and 1 days, each divided by 365.242.
    assert rows_of(cohort.first_admit_age(spark, hospital), "row_id", "first_admit_age") == [
        (1, 40.0), (2, 74.5), (3, 0.0)]


def test_diagnoses_link_through_their_stay(spark, hospital):
    assert rows_of(cohort.patient_diagnoses(spark, hospital), "diagnosis_row_id", "subject_id", "hadm_id") == [
        (1, 1, 10), (2, 1, 11), (3, 1, 11), (4, 1, 12), (5, 2, 20), (6, 2, 21), (7, 3, 30)]


def test_row_counts_and_preview(spark, hospital):
    assert rows_of(cohort.table_row_counts(spark, hospital), "table_name", "row_count") == sorted(
        (name, len(rows)) for name, (_, rows) in HOSPITAL.items())
    assert rows_of(cohort.admissions_preview(spark, hospital), "row_id", "admission_type")[:2] == [
        (5, "ELECTIVE"), (6, "URGENT")]


def test_death_rates_leave_out_newborns_and_patients_without_a_stay(spark, hospital):
    got = rows_of(cohort.mortality_by_age_group(spark, hospital), "gender_indicator", "patients", "deaths", "death_rate")
    assert got == [(0, 1, 1, 1.0), (1, 1, 0, 0.0)]
    got = rows_of(cohort.sepsis_mortality_by_age_group(spark, hospital), "patients", "deaths", "death_rate")
    assert got == [(1, 0, 0.0), (1, 1, 1.0)]


def test_top_procedures_rank_by_total_then_code(spark, hospital):
    # Stay 11 has two sepsis codes, so each of its procedures counts twice.
    assert rows_of(stays.top_sepsis_procedures(spark, hospital), "rank", "icd9_code", "total", "patients") == [
        (1, "0331", 3, 2), (2, "3893", 2, 1), (3, "9904", 2, 1)]


def test_labs_of_windowed_sepsis_stays(spark, hospital):
    # The largest value in mg is 4; lab 1 repeats for the two sepsis codes of its stay.
    assert [(r.lab_row_id, r.featurevalue) for r in sorted(
        stays.cohort_labs_in_window(spark, hospital).collect(), key=lambda r: r.lab_row_id)] == [
        (1, 0.5), (1, 0.5), (3, 0.25), (5, None)]


def test_prescriptions_of_windowed_sepsis_stays(spark, hospital):
    # The largest amount in mL is 10.
    assert rows_of(stays.cohort_prescriptions(spark, hospital), "subject_id", "drug", "featurevalue") == [
        (1, "Heparin", 0.5), (1, "Heparin ", 1.0)]


def test_typed_loads_flag_what_did_not_convert(spark, hospital):
    assert rows_of(cohort.patients_typed_load(spark, hospital).where("row_id > 1"), "row_id", "valid_dod") == [
        (2, True), (3, False), (4, False)]
    loaded = cohort.labevents_typed_load(spark, hospital)
    assert rows_of(loaded.where("not valid_hadm"), "row_id", "hadm_id") == [(4, None)]
    assert rows_of(loaded.where("row_id = 1"), "hadm_id") == [(11,)]


def test_feature_support_counts_patients(spark, hospital):
    got = {r.feature: (r.patients, r.share, r.total) for r in features.feature_support_profile(spark, hospital).collect()}
    # Item 500 has 0.5 + 1 for patient 1 and 0.75 for patient 2; patient 3 is a newborn without labs.
    assert got["lab:500"] == (2, 1.0, 2.25)
    assert got["proc:3893"] == (1, 0.5, 2.0)
