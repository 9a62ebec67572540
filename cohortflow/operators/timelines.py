"""What happened around each drug order: earlier lab results, unbroken treatment, drugs taken together.

Patients differ by orders of magnitude in how many events they have. So time
is cut into spans, and the work on one patient is dealt among tasks by test or
drug and by span. Repeated rows are merged before they meet other rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_DAYS = 32
#: Rows that one task puts in order at a time, where rows are many times those of the tables.
TASK_ROWS = 1_000_000


def day_number(time: str | Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(F.to_date(time))


def span_of(day: Column, days: int = SPAN_DAYS) -> Column:
    return F.floor(day / days).cast("int")


def finite_results(labs: DataFrame) -> DataFrame:
    """``subject_id, itemid, charttime, valuenum``: one row for each time, with its greatest finite value."""
    usable = labs.where(F.col("subject_id").isNotNull() & F.col("itemid").isNotNull() & F.col("charttime").isNotNull()
                        & (F.abs("valuenum") < float("inf")))
    return usable.groupBy("subject_id", "itemid", "charttime").agg(F.max("valuenum").alias("valuenum"))


def tasks_for(moments: DataFrame, tests: DataFrame) -> int:
    """How many tasks it takes to look up every test of a patient at each moment, with ``TASK_ROWS`` each.

    Both tables have a ``subject_id``. The tables themselves are far smaller
    than what they give together, so their size says little about it.
    """
    times = moments.groupBy("subject_id").agg(F.count(F.lit(1)).alias("times"))
    rows = tests.groupBy("subject_id").agg(F.count(F.lit(1)).alias("tests")).join(times, "subject_id").agg(F.sum(F.col("times") * F.col("tests"))).first()[0]
    return max(moments.sparkSession.sparkContext.defaultParallelism, ceil((rows or 0) / TASK_ROWS))


def latest_results_before(moments: DataFrame, results: DataFrame, tasks: int, days: int = SPAN_DAYS) -> DataFrame:
    """Every row of ``moments`` with the latest result of each lab test strictly before it.

    ``moments`` has ``subject_id`` and ``at``, and may have other columns and
    repeated rows; ``results`` comes from :func:`finite_results`. Adds
    ``itemid, charttime, valuenum``. A result is the latest until the next one
    of its test. What was known when a span began is carried over from the last
    result of the spans before it, so moments meet only results of their span.
    Spans are dealt among as many tasks as :func:`tasks_for` says, and rows
    multiply only there, after they were dealt.
    """
    key = ["subject_id", "itemid"]
    # Every result has a span. The filter and the alias make both uses of the events alike to the planner, so they share a shuffle.
    events = results.select(*key, span_of(day_number("charttime"), days).alias("span"), F.col("charttime").alias("charttime"), "valuenum") \
        .where("span is not null")
    tests = results.groupBy(*key).agg(F.min("charttime").alias("first"))
    timed = moments.withColumn("span", span_of(day_number("at"), days))

    # One row for each span with results and one for each with moments: few, however many events there are.
    # Moments are merged before they meet the tests, as each of them meets every test of its patient.
    latest = events.groupBy(*key, "span").agg(F.max("charttime").alias("charttime"), F.max_by("valuenum", "charttime").alias("valuenum"))
    visited = timed.groupBy("subject_id", "span").agg(F.max("at").alias("at")).join(tests, "subject_id").where("at > first") \
        .select(*key, "span", F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("double"))
    # A visit comes before the results of its span.
    before = Window.partitionBy(*key).orderBy("span", F.asc_nulls_first("charttime")).rowsBetween(Window.unboundedPreceding, -1)
    result = F.when(F.col("charttime").isNotNull(), F.struct("charttime", "valuenum"))
    carried = latest.union(visited).withColumn("known", F.last(result, ignorenulls=True).over(before)) \
        .where("charttime is null and known is not null").select(*key, "span", "known.*")

    following = Window.partitionBy("subject_id", "span", "itemid").orderBy("charttime")
    known = events.union(carried).repartition(tasks, "subject_id", "span").withColumn("next", F.lead("charttime").over(following))
    # Both sides grow with the events, so neither is sent to every task.
    return timed.repartition(tasks, "subject_id", "span").join(known.hint("merge"), ["subject_id", "span"]) \
        .where("at > charttime and (next is null or at <= next)").drop("span", "next")


def lab_values_before_orders(orders: DataFrame, labs: DataFrame) -> DataFrame:
    """Every drug order with the patient's latest earlier result of each lab test.

    One row per order and test that has an earlier result, of whatever age or
    stay: ``row_id, subject_id, drug, startdate, itemid, charttime,
    valuenum``. Of several results of that time the greatest counts. Orders
    without a start give no row.
    """
    timed = orders.where("subject_id is not null and startdate is not null").select("row_id", "subject_id", "drug", F.col("startdate").alias("at"))
    tasks = tasks_for(timed, labs.select("subject_id", "itemid").distinct())
    return latest_results_before(timed, finite_results(labs), tasks) \
        .select("row_id", "subject_id", "drug", F.col("at").alias("startdate"), "itemid", "charttime", "valuenum")


def drug_exposure_episodes(orders: DataFrame) -> DataFrame:
    """Unbroken periods in which a patient was on a drug: ``subject_id, drug, start_date, end_date, orders``.

    An order covers its days from start to end, or only its first day if the
    end is missing or earlier. Orders that share a day or follow each other
    without a day between belong to one episode. Orders without a start or a
    drug are left out.
    """
    start = F.to_date("startdate")
    covered = orders.where("startdate is not null and drug is not null").select(
        "subject_id", "drug", start.alias("start_date"), F.greatest(start, F.to_date("enddate")).alias("end_date"))
    # Of the orders that start on one day only the longest matters, so a patient and drug have a row a day at most.
    days = covered.groupBy("subject_id", "drug", "start_date").agg(F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("orders"))
    order = Window.partitionBy("subject_id", "drug").orderBy("start_date")
    until = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = days.withColumn("begins", F.coalesce(F.col("start_date") > F.date_add(until, 1), F.lit(True)).cast("int"))
    return begins.withColumn("episode", F.sum("begins").over(order)).groupBy("subject_id", "drug", "episode").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("orders").alias("orders")).drop("episode")


def drugs_given_together(episodes: DataFrame, days: int = SPAN_DAYS) -> DataFrame:
    """Pairs of drugs that patients take on the same day: ``drug_a, drug_b, patients, shared_days``.

    Episodes are cut at the ends of spans and meet only within a span, so long
    histories are neither compared as a whole nor kept in one task. As the
    episodes of one drug never overlap, the days that their parts share add up.
    """
    start, end = day_number("start_date"), day_number("end_date")
    cut = episodes.where("subject_id is not null").select(
        "subject_id", "drug", start.alias("from"), end.alias("to"), F.explode(F.sequence(span_of(start, days), span_of(end, days))).alias("span")) \
        .select("subject_id", "span", "drug", F.greatest("from", F.col("span") * days).alias("from"),
                F.least("to", F.col("span") * days + days - 1).alias("to"))
    one = cut.select("subject_id", "span", F.col("drug").alias("drug_a"), F.col("from").alias("from_a"), F.col("to").alias("to_a"))
    other = cut.select("subject_id", "span", F.col("drug").alias("drug_b"), F.col("from").alias("from_b"), F.col("to").alias("to_b"))
    shared = F.least("to_a", "to_b") - F.greatest("from_a", "from_b") + 1
    return one.join(other, ["subject_id", "span"]).where("drug_a < drug_b").withColumn("shared", shared).where("shared > 0") \
        .groupBy("drug_a", "drug_b", "subject_id").agg(F.sum("shared").alias("shared")) \
        .groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("patients"), F.sum("shared").alias("shared_days"))


def hourly_chart_series(admissions: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Bedside measurements as one value an hour: ``row_id, hadm_id, itemid, hours, values``.

    One row per stay (``row_id`` and ``hadm_id`` are the admission's) and item
    measured during it. ``values`` has an entry for each hour of the stay, a
    started one included: the latest value known when that hour ends, the
    greatest if several share the time, and null before the first. Only the
    last value of an hour is kept before hours are put in order, so a stay with
    very many measurements has no more entries than hours.
    """
    seconds = lambda end: F.timestamp_diff("SECOND", F.col("admittime"), F.col(end))
    stays = admissions.where("hadm_id is not null and dischtime > admittime").select("row_id", "hadm_id", "admittime", "dischtime") \
        .withColumn("hours", F.ceil(F.timestamp_diff("MICROSECOND", F.col("admittime"), F.col("dischtime")) / 3_600_000_000).cast("int"))
    events = chartevents.where(F.col("itemid").isNotNull() & (F.abs("valuenum") < float("inf"))).select("hadm_id", "itemid", "charttime", "valuenum")
    last = events.join(stays, "hadm_id").where("charttime >= admittime and charttime < dischtime") \
        .groupBy("row_id", "hadm_id", "itemid", "hours", F.floor(seconds("charttime") / 3600).cast("int").alias("hour")) \
        .agg(F.max(F.struct("charttime", "valuenum"))["valuenum"].alias("value"))
    known = last.groupBy("row_id", "hadm_id", "itemid", "hours").agg(F.sort_array(F.collect_list(F.struct("hour", "value"))).alias("k"))
    # Each value fills the hours until the next one.
    until = lambda i: F.coalesce(F.get("k", i + 1)["hour"], F.col("hours"))
    filled = F.flatten(F.transform("k", lambda v, i: F.array_repeat(v["value"], until(i) - v["hour"])))
    empty = F.array_repeat(F.lit(None).cast("double"), F.col("k")[0]["hour"])
    return known.select("row_id", "hadm_id", "itemid", "hours", F.concat(empty, filled).alias("values"))
