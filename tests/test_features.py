"""Feature construction: one-patient sums, gender tuples, vocabulary, vectors, scaling.

The patients, events and values here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import SparseVector

from cohortflow.operators import features as fe


def as_dict(df, *keys):
    return {tuple(r[k] for k in keys): r["value"] for r in df.collect()}


# Events of several patients as (patient, item, value), and their sums.
EVENTS = [(7, 40, 0.25), (7, 41, 3.0), (9, 40, 0.5), (7, 40, 0.5), (9, 40, -2.0), (7, 41, 0.0)]
SUMS = {(7, 40): 0.75, (7, 41): 3.0, (9, 40): -1.5}


def test_lab_values_add_up_by_patient_and_item(spark):
    df = spark.createDataFrame(EVENTS, "subject_id long, itemid long, featurevalue double")
    assert as_dict(fe.lab_features(df), "subject_id", "itemid") == SUMS


def test_doses_add_up_by_patient_and_exact_drug_name(spark):
    names = {40: "Heparin", 41: "Heparin "}
    df = spark.createDataFrame([(p, names[i], v) for p, i, v in EVENTS], "subject_id long, drug string, featurevalue double")
    assert as_dict(fe.prescription_features(df), "subject_id", "drug") == {(p, names[i]): v for (p, i), v in SUMS.items()}


def test_procedure_counts_add_up_by_patient_and_code(spark):
    df = spark.createDataFrame([(3, "0331", 2), (4, "0331", 5), (3, "0331", 4), (3, "331", 1)],
                               "subject_id long, icd9_code string, featurecount long")
    assert as_dict(fe.procedure_features(df), "subject_id", "icd9_code") == {
        (3, "0331"): 6.0, (4, "0331"): 5.0, (3, "331"): 1.0}


def test_sums_are_sums_not_counts(spark):
    df = spark.createDataFrame([(1, "A", 2.0), (1, "A", 3.0), (2, "A", 7.0)],
                               "subject_id long, drug string, featurevalue double")
    assert as_dict(fe.prescription_features(df), "subject_id", "drug") == {
        (1, "A"): 5.0, (2, "A"): 7.0}


def test_demographics_and_legacy_collision(spark):
    pts = spark.createDataFrame(
        [(1, "M", 1, 0, 5), (2, "F", 0, 1, 5), (3, "U", None, 0, 3)],
        "subject_id long, gender string, gender_indicator int, expire_flag int, "
        "age_group_indicator int")
    got = as_dict(fe.demographic_features(pts), "subject_id", "feature")
    assert got == {(1, "demo:M"): 1.0, (1, "demo:age_group"): 5.0, (2, "demo:F"): 0.0,
                   (2, "demo:age_group"): 5.0, (3, "demo:age_group"): 3.0}
    legacy = as_dict(fe.demographic_features(pts, legacy=True), "subject_id", "feature")
    assert legacy == {(1, "demo:M"): 6.0, (2, "demo:F"): 5.0}


def test_names_without_prefix_share_one_name_space(spark):
    labs = spark.createDataFrame([(1, 331, 0.5)], "subject_id long, itemid long, featurevalue double")
    doses = spark.createDataFrame([(1, "NaCl: 0.9%", 2.0)], "subject_id long, drug string, featurevalue double")
    codes = spark.createDataFrame([(1, "331", 4), (1, "0331", 1)], "subject_id long, icd9_code string, featurecount long")
    pts = spark.createDataFrame([(1, "M", 1, 5)], "subject_id long, gender string, gender_indicator int, age_group_indicator int")
    merged = fe.merge_features(fe.feature_tuples(labs, doses, codes, pts, prefix=False))
    assert as_dict(merged, "feature") == {
        ("331",): 4.5, ("0331",): 1.0, ("NaCl: 0.9%",): 2.0, ("M",): 1.0, ("age_group",): 5.0}
    merged = fe.merge_features(fe.feature_tuples(labs, doses, codes, pts))
    assert as_dict(merged, "feature") == {("lab:331",): 0.5, ("proc:331",): 4.0, ("proc:0331",): 1.0,
                                          ("rx:NaCl: 0.9%",): 2.0, ("demo:M",): 1.0, ("demo:age_group",): 5.0}


def test_vocabulary_binary_order_and_vectors(spark):
    merged = spark.createDataFrame(
        [(1, "rx:b", 2.0), (1, "demo:M", 1.0), (2, "rx:B", 0.0), (2, "lab:7", 3.5),
         (3, "rx:a", 1.0)], "subject_id long, feature string, value double")
    vocab = fe.feature_vocabulary(merged)
    ids = {r.feature: r.feature_id for r in vocab.collect()}
    assert ids == {"demo:M": 0, "lab:7": 1, "rx:B": 2, "rx:a": 3, "rx:b": 4}
    vec = {r.subject_id: r for r in fe.feature_vectors(merged, vocab).collect()}
    assert vec[1].size == 5 and vec[1].indices == [0, 4] and vec[1].values == [1.0, 2.0]
    # A tuple whose value is 0 keeps its entry.
    assert vec[2].indices == [1, 2] and vec[2].values == [3.5, 0.0]


def test_vocabulary_numbering_across_many_ranges(spark):
    names = [f"f{i:05d}" for i in range(3000)]
    merged = spark.createDataFrame([(i % 17, n, 1.0) for i, n in enumerate(names)],
                                   "subject_id long, feature string, value double")
    got = {r.feature: r.feature_id
           for r in fe.dense_index(merged.select("feature").distinct(), "feature", "feature_id",
                                   num_partitions=13).collect()}
    assert got == {n: i for i, n in enumerate(sorted(names))}


def test_sparse_ml_vector_layout(spark):
    df = spark.createDataFrame([(1, 4, [0, 3], [1.5, -2.0]), (2, 2, [], [])],
                               "subject_id long, size int, indices array<int>, values array<double>")
    got = {r.subject_id: r.features for r in fe.with_ml_vectors(df).collect()}
    assert got == {1: SparseVector(4, [0, 3], [1.5, -2.0]), 2: SparseVector(2, [], [])}


def test_standardize_matches_sample_deviation(spark):
    rows = [(i, 2, [0, 1] if i < 48 else [1], [1.0, 7.0] if i < 48 else [7.0])
            for i in range(100)]
    vectors = spark.createDataFrame(rows, "subject_id long, size int, indices array<int>, "
                                          "values array<double>")
    got = {r.subject_id: r["values"] for r in fe.standardized_features(vectors).collect()}
    assert got[0][0] == pytest.approx(1.035615758860399, abs=1e-12)
    assert got[99][0] == pytest.approx(-0.9559530081788297, abs=1e-12)
    assert got[0][1] == 0.0 and got[99][1] == 0.0


def test_merge_drops_missing_patients_and_sums(spark):
    tuples = spark.createDataFrame([(1, "x", 1.0), (1, "x", 2.5), (None, "x", 4.0)],
                                   "subject_id long, feature string, value double")
    assert as_dict(fe.merge_features(tuples), "subject_id", "feature") == {(1, "x"): 3.5}


def test_constant_event_counts(spark):
    labs = spark.createDataFrame([(1, 5), (1, 5), (None, 5), (2, None)], "subject_id long, itemid long")
    rx = spark.createDataFrame([(1, "A"), (1, "a"), (1, None)], "subject_id long, drug string")
    proc = spark.createDataFrame([(2, "0123")], "subject_id long, icd9_code string")
    got = as_dict(fe.constant_event_counts(labs, rx, proc), "subject_id", "feature")
    assert got == {(1, "lab:5"): 2.0, (1, "rx:A"): 1.0, (1, "rx:a"): 1.0, (2, "proc:0123"): 1.0}


def test_feature_patients(spark):
    merged = spark.createDataFrame([(1, "a", 1.0), (1, "b", 1.0), (2, "a", 0.0)],
                                   "subject_id long, feature string, value double")
    assert sorted(r[0] for r in fe.feature_patients(merged).collect()) == [1, 2]


def test_standardize_single_patient_gives_zeros(spark):
    vectors = spark.createDataFrame([(1, 3, [0, 2], [4.0, -1.0])],
                                    "subject_id long, size int, indices array<int>, values array<double>")
    assert fe.standardized_features(vectors).first()["values"] == [0.0, 0.0, 0.0]
