"""Column expressions: number parsing, dates, bands, gender and the split hash."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow.functions import columns as c


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_plain_numbers(spark):
    vals = ["0.5", "1.25", "12.345", "250", "5.", " 10", ".", "1-2", "1d", "1,000", "$1",
            "1/2", "", None, "1.25 ", "NaN", "Infinity", "-3", "+.5", "\t7\n"]
    want = [0.5, 1.25, 12.345, 250.0, 5.0, 10.0, None, None, None, None, None,
            None, None, None, 1.25, None, None, -3.0, 0.5, 7.0]
    assert one_col(spark, vals, c.plain_number) == want


def test_truncated_numbers(spark):
    vals = ["0.5", "1.25", "12.345", "250", "5.", ".", "1-2", "1d", "9", None]
    want = [0.5, 0.25, 0.34, 25.0, None, None, None, None, 9.0, None]
    assert one_col(spark, vals, c.truncated_number) == want


def test_unit_key(spark):
    assert one_col(spark, ["mL", "ml ", "ML", None, "Tab "], c.unit_key) == [
        "ml", "ml", "ml", None, "tab"]


def test_date_text(spark):
    vals = ["2100-03-01 10:00:00", "2100-03-01", "", None, "2100-02-30", "junk",
            "2100-03-01T10:00:00", " 2100-03-01"]
    want = [dt.datetime(2100, 3, 1, 10), dt.datetime(2100, 3, 1), None, None, None, None,
            None, None]
    assert one_col(spark, vals, c.parse_date_text) == want


def test_integer_text(spark):
    vals = ["123", " 45 ", "", None, "12a", "+7", "9" * 30]
    assert one_col(spark, vals, c.parse_integer_text) == [123, 45, None, None, None, 7, None]


def test_gender_indicator(spark):
    vals = ["M", "m", "F ", "f", "U", "", None, " M"]
    assert one_col(spark, vals, c.gender_indicator) == [1, 1, 0, 0, None, None, None, None]


@pytest.mark.parametrize("age,band,code", [
    (1.0, "neonate", 1), (1.01, "middle", 0), (13.99, "middle", 0), (14.0, "15-26", 2),
    (26.0, "26-40", 3), (40.0, "40-60", 4), (60.0, "60-89", 5), (89.0, "60-89", 5),
    (89.01, ">89", 6), (300.0, ">89", 6), (None, "middle", 0),
])
def test_age_bands(spark, age, band, code):
    df = spark.createDataFrame([(age,)], "age double")
    row = df.select(c.age_group("age", F.lit(True)).alias("g")) \
            .select("g", c.age_group_indicator("g").alias("i")).first()
    assert (row.g, row.i) == (band, code)


def test_no_admission_gives_null_band(spark):
    df = spark.createDataFrame([(50.0,)], "age double")
    row = df.select(c.age_group("age", F.lit(False)).alias("g")) \
            .select("g", c.age_group_indicator("g").alias("i")).first()
    assert (row.g, row.i) == (None, 0)


def test_age_counts_midnights(spark):
    df = spark.createDataFrame([(dt.datetime(2100, 1, 1, 23, 59), dt.datetime(2100, 1, 2, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    days = df.select(F.datediff("b", "a")).first()[0]
    assert days == 1
    assert df.select(c.age_in_years("a", "b")).first()[0] == round(1 / 365.242, 2)


def test_split_fraction_depends_on_seed_and_key_only(spark):
    ids = list(range(2000))
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    a = dict(df.select("id", c.split_fraction("id", 11).alias("f")).collect())
    b = dict(df.repartition(7).select("id", c.split_fraction("id", 11).alias("f")).collect())
    other = dict(df.select("id", c.split_fraction("id", 12).alias("f")).collect())
    assert a == b
    assert a != other
    assert all(0.0 <= v < 1.0 for v in a.values())
    share = sum(v < 0.6 for v in a.values()) / len(a)
    assert abs(share - 0.6) < 0.03


def test_numbers_too_large_and_dates_before_a_line_break_are_missing(spark):
    df = spark.createDataFrame([("9" * 400, "2100-01-01\n"), ("12.5", "2100-01-01")], "amount string, died string")
    got = df.select(c.plain_number("amount").alias("n"), c.parse_date_text("died").isNull().alias("none")).collect()
    assert [tuple(r) for r in got] == [(None, True), (12.5, False)]
