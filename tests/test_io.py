"""File sources and sinks: exact round trips and header checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.plans import features, stays
from cohortflow.plans.features import read_tuple_lines, tuple_lines
from cohortflow.sources import files, tables

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("v", T.DoubleType())])


def test_csv_round_trip_keeps_nulls_empty_text_and_commas(spark, workdir):
    rows = [(1, None, None), (2, "", 1.5), (3, 'a,"b"\nc', -0.1), (4, "plain", 1e-7)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(workdir, "PATIENTS_X.csv")
    files.csv_sink(df, path)
    back = files.csv_source(spark, path, SCHEMA)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    # Registered under the file's own name.
    assert spark.table("PATIENTS_X").count() == 4
    # Writing again replaces the earlier output.
    files.csv_sink(df.limit(1), path)
    assert files.csv_source(spark, path, SCHEMA).count() == 1


def test_csv_round_trip_keeps_edge_white_space_and_text_like_the_null_marker(spark, workdir):
    names = ["X", "X ", " X", "\t", "\\N", "\\\\N", "a\\", '\\"', "\\n", None]
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    back = files.written_extract(df, os.path.join(workdir, "names.csv"))
    assert [r.name for r in back.orderBy("id").collect()] == names


@pytest.mark.parametrize("job", [features.patient_extract, features.prescription_extract, features.lab_extract,
                                 stays.cohort_procedure_counts])
def test_extracts_are_written_with_header_and_quotes(spark, small_dir, workdir, job):
    path = os.path.join(workdir, "extract.csv")
    files.csv_sink(spark.range(3), path)  # an earlier output, to be replaced
    rows = job(spark, small_dir, path)
    lines = spark.read.text(path).limit(1).first()[0]
    assert lines == ",".join(f'"{c}"' if lines[0] == '"' else c for c in rows.columns)
    assert rows.count() > 3


def test_rows_that_do_not_convert_are_counted(spark, caplog):
    patients = spark.createDataFrame([(1, "2101-02-03"), (2, "soon"), (3, None), (4, "")], "row_id long, dod string")
    for name in ("subject_id", "gender", "dob", "dod_hosp", "dod_ssn", "expire_flag"):
        patients = patients.withColumn(name, F.lit(None).cast("string"))
    typed = tables.reported(tables.typed_patients(patients), "valid_dod")
    assert tables.invalid_rows(typed, "valid_dod") == 2
    assert "2 rows have a value that did not convert" in caplog.text


def test_csv_reads_by_header_name_and_rejects_missing_columns(spark, workdir):
    path = os.path.join(workdir, "reordered.csv")
    swapped = spark.createDataFrame([("x", 2.0, 7)], "name string, v double, id long")
    files.csv_sink(swapped, path)
    row = files.csv_source(spark, path, SCHEMA).first()
    assert (row.id, row.name, row.v) == (7, "x", 2.0)
    files.csv_sink(swapped.drop("v"), path)
    with pytest.raises(ValueError, match="lacks required columns"):
        files.csv_source(spark, path, SCHEMA)


@pytest.mark.parametrize("path,name", [
    ("data/PATIENTS_X.csv", "PATIENTS_X"), ("a/b-c.csv", "c"), ("X.csv.gz", "gz"),
    ("plain", "plain"),
])
def test_view_name_from_path(path, name):
    assert files.table_name_from_path(path) == name


def test_libsvm_round_trip_writes_dense_zeros(spark, workdir):
    ex = spark.createDataFrame([(1.0, [0.0, 2.5, -1.0]), (0.0, [0.0, 0.0, 0.0])],
                               "label double, features array<double>")
    path = os.path.join(workdir, "svm")
    files.libsvm_sink(ex, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["0.0 1:0.0 2:0.0 3:0.0", "1.0 1:0.0 2:2.5 3:-1.0"]
    back = sorted((r.label, r.features) for r in files.libsvm_source(spark, path, 3).collect())
    assert back == [(0.0, [0.0, 0.0, 0.0]), (1.0, [0.0, 2.5, -1.0])]


def test_text_lines_split_at_first_and_last_comma(spark, workdir):
    rows = [(1, "rx:a, b", 0.1 + 0.2), (2, "lab:5", 1e-300), (1, "rx:two\nlines\r\u2028end\\n", 1.0)] + [
        (i, f"rx:drug {i}, {i % 3}", i / 7) for i in range(3, 40)]
    merged = spark.createDataFrame(rows, "subject_id long, feature string, value double")
    path = os.path.join(workdir, "lines")
    files.text_sink(tuple_lines(merged), path, num_files=3)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 3
    back = sorted(read_tuple_lines(spark, path).collect())
    assert back == sorted(merged.collect())


def test_snapshot_reads_the_stored_copy(spark, workdir):
    df = spark.range(5).withColumnRenamed("id", "k")
    stored = files.snapshot_table(df, os.path.join(workdir, "snap"))
    assert "FileScan parquet" in stored._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.k for r in stored.collect()) == [0, 1, 2, 3, 4]
