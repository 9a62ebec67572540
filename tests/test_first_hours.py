"""Features of a stay's first hours, and the model of death in hospital on them."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from cohortflow.operators import first_hours as fh
from cohortflow.plans import history

START = datetime(2101, 5, 1, 8)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def test_only_values_of_the_first_hours_count(spark):
    stays = spark.createDataFrame([(1, 10, START), (2, 10, START), (3, None, START)], "row_id long, hadm_id long, admittime timestamp_ntz")
    chart = spark.createDataFrame(
        [(10, 7, at(h), v) for h, v in ((-0.1, 90.0), (0, 3.0), (5, 9.0), (20, 4.0), (20, 6.0), (48, 99.0), (1, float("nan")), (2, None))]
        + [(None, 7, at(1), 5.0), (10, None, at(1), 5.0)], "hadm_id long, itemid long, charttime timestamp_ntz, valuenum double")
    labs = spark.createDataFrame([(" 10 ", 7, at(47.9), -1.0), ("010", 7, at(1), 5.0), ("", 7, at(1), 5.0)],
                                 "hadm_id string, itemid long, charttime timestamp_ntz, valuenum double")
    got = {tuple(r) for r in fh.first_measurements(stays, chart, labs).collect()}
    assert got == {(row, *rest) for row in (1, 2) for rest in (("chart", 7, 3.0, 9.0, 6.0), ("lab", 7, -1.0, -1.0, -1.0))}


def test_unknown_measurements_count_as_average(spark):
    tuples = spark.createDataFrame(
        [(1, "a", 10.0, True), (2, "a", 30.0, True), (3, "a", 1e9, True), (1, "same", 5.0, True), (2, "same", 5.0, True),
         (1, "type:X", 1.0, False), (3, "new", 1.0, True)], "row_id long, feature string, value double, measured boolean")
    scales = fh.feature_scales(tuples.where("row_id < 3"))
    assert {tuple(r) for r in scales.collect()} == {("a", 20.0, 10.0), ("type:X", 0.0, 1.0)}
    got = {tuple(r) for r in fh.scaled_tuples(tuples, scales).collect()}
    assert got == {(1, "a", -1.0), (2, "a", 1.0), (3, "a", fh.FARTHEST), (1, "type:X", 1.0)}


@pytest.fixture(scope="module")
def raw(spark, medium_dir):
    return {n: spark.read.parquet(f"{medium_dir}/{n}.parquet") for n in ("patients", "admissions", "chartevents", "labevents")}


def test_scores_ignore_outcomes_of_held_out_stays(spark, medium_dir, raw, workdir):
    scored = {r.row_id: r for r in history.hospital_death_run(spark, medium_dir, f"{workdir}/run").collect()}
    assert scored and all(0 <= r.score <= 1 and r.prediction == float(r.score > 0.5) for r in scored.values())
    splits = {}
    for r in scored.values():
        splits.setdefault(r.subject_id, set()).add(r.split)
    assert all(len(s) == 1 for s in splits.values())
    assert len(spark.read.option("header", True).csv(f"{workdir}/run/metrics").collect()) == 4
    # Made up for the test: the same hospital with every held-out outcome turned round.
    held_out = spark.createDataFrame([(r.row_id,) for r in scored.values() if r.split == "test"], "row_id long")
    turned = raw["admissions"].join(held_out.selectExpr("row_id", "1 as turn"), "row_id", "left") \
        .selectExpr("* except (turn, hospital_expire_flag)",
                    "if(turn = 1, 1 - hospital_expire_flag, hospital_expire_flag) as hospital_expire_flag")
    for name, table in (raw | {"admissions": turned.select(*raw["admissions"].columns)}).items():
        table.write.parquet(f"{workdir}/turned/{name}.parquet")
    again = {r.row_id: r for r in history.hospital_death_run(spark, f"{workdir}/turned", f"{workdir}/again").collect()}
    assert again.keys() == scored.keys()
    for row, r in scored.items():
        assert again[row].score == pytest.approx(r.score, abs=1e-6)
        assert again[row].label == (1 - r.label if r.split == "test" else r.label)
