"""Approximate patient numbers for any period, from small summaries stored per day.

A summary is a theta sketch: it can be united with those of other days, and
sketches of tested and of treated patients can be intersected. So a question
about a month or a year reads a few kilobytes a day instead of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Power of two of the ids a sketch keeps; at 14 one standard error is 0.8 %.
SKETCH_SIZE = 14


def daily_summaries(labs: DataFrame, orders: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``day, tested, treated``: sketches of the patients with a lab result, and with a drug order, on each day."""
    tested = labs.select(F.to_date("charttime").alias("day"), F.col("subject_id").alias("tested"), F.lit(None).cast("bigint").alias("treated"))
    treated = orders.select(F.to_date("startdate"), F.lit(None).cast("bigint"), "subject_id")
    return tested.union(treated).where("day is not null and coalesce(tested, treated) is not null").groupBy("day").agg(
        F.theta_sketch_agg("tested", size).alias("tested"), F.theta_sketch_agg("treated", size).alias("treated"))


def active_patients(summaries: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Patients tested, treated and both in each calendar month and year, from daily summaries."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("period_start")) for p in ("month", "year")])
    united = summaries.select(F.inline(periods), "tested", "treated").groupBy("period", "period_start").agg(
        F.theta_union_agg("tested", size).alias("tested"), F.theta_union_agg("treated", size).alias("treated"))
    return united.select(
        "period", "period_start", F.theta_sketch_estimate("tested").alias("tested"), F.theta_sketch_estimate("treated").alias("treated"),
        F.theta_sketch_estimate(F.theta_intersection("tested", "treated")).alias("tested_and_treated"))
