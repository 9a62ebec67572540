"""Streaming jobs: index dates and lab counts kept current as events arrive.

Events are read with Structured Streaming from a folder (or glob) of
Parquet files that only ever grows. A stateful aggregation keeps the running
result per key in the checkpointed state store; in ``update`` mode each
micro-batch emits only the keys it changed, with their full current values,
and ``foreachBatch`` upserts those into a keyed table (see ``keyed_table``).
Progress and state live in the checkpoint folder, so a stopped query resumes
where it left off.

Events stored late or stored twice are not dropped: the aggregates have no
watermark, because the index date must see every chart event ever stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.cohort import index_date_column, last_chart_times
from cohortflow.plans import sql_common as sq
from cohortflow.session import scratch_dir
from cohortflow.sources.tables import SCHEMAS, Tables, table_path
from cohortflow.streaming import feature_table, keyed_table

EMPTY_BATCH = -1

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_ROW_COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    The running totals have one entry per patient (or patient and test), far
    more than executor memory holds at scale; RocksDB keeps them on local disk
    and checkpoints them incrementally. RocksDB would look up every entry
    before it writes or removes it, only to report how many there are, so that
    count is off. Settings made by the user win.
    """
    for key, value in ((STATE_STORE_KEY, ROCKSDB_STATE_STORE), (STATE_ROW_COUNT_KEY, "false")):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream path: folders and globs as they are, a single file as a glob.

    The file source lists a folder; a single file is turned into a glob
    matching just that name. The check goes through the Hadoop file system
    of the path, so it works on any storage Spark reads.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return f"{folder}/{{{name}}}"
    return path


def read_event_stream(spark: SparkSession, path: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a growing set of Parquet files with a raw table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, path))


def _run(query, available_now: bool):
    if available_now:
        query.awaitTermination()
    return query


def chart_time_table(output_path: str) -> str:
    """Where the index dates keep each patient's latest chart time (key ``subject_id``), for compaction."""
    return os.path.join(output_path, "last_chart_times")


def start_index_dates(spark: SparkSession, patients: DataFrame, chartevents_path: str,
                      output_path: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Keep every patient's index date current while chart events stream in.

    ``patients`` is a static table; each start stores it anew, so new, changed
    and removed patients take effect at once. The stream keeps the latest
    chart time of every subject, and reading puts the two together. With
    ``available_now`` the call returns once all present files are processed;
    otherwise the running query is returned.
    """
    keyed_table.replace_all(patients.select("row_id", "subject_id", "expire_flag", "dod"),
                            os.path.join(output_path, "patients"))
    charts = chart_time_table(output_path)
    # Gives the table its columns before the first events arrive.
    none = spark.createDataFrame([], "subject_id long, last_charttime timestamp_ntz")
    keyed_table.upsert(none, charts, EMPTY_BATCH)

    prefer_rocksdb_state(spark)
    events = read_event_stream(spark, chartevents_path, "chartevents", max_files_per_trigger)
    latest = last_chart_times(events)

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed_table.upsert(batch, charts, batch_id)

    writer = (latest.writeStream.outputMode("update").foreachBatch(apply)
                    .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def read_index_dates(spark: SparkSession, output_path: str) -> DataFrame:
    """Current index dates: ``row_id, subject_id, expire_flag, index_date``."""
    patients = keyed_table.read_newest(spark, os.path.join(output_path, "patients"))
    charts = keyed_table.read_latest(spark, chart_time_table(output_path), ["subject_id"])
    return patients.join(charts, "subject_id", "left").select(
        "row_id", "subject_id", "expire_flag",
        index_date_column("expire_flag", "last_charttime", "dod").alias("index_date"))


def start_lab_event_counts(spark: SparkSession, labevents_path: str, output_path: str,
                           checkpoint_path: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Running count, value sum and last time per patient and lab test.

    Rows without patient or test are skipped. Each micro-batch upserts the
    changed (``subject_id``, ``itemid``) groups with their running totals.
    """
    prefer_rocksdb_state(spark)
    events = read_event_stream(spark, labevents_path, "labevents", max_files_per_trigger)
    totals = (events.where(F.col("subject_id").isNotNull() & F.col("itemid").isNotNull())
                    .groupBy("subject_id", "itemid")
                    .agg(F.count(F.lit(1)).alias("events"),
                         F.sum("valuenum").alias("valuenum_sum"),
                         F.max("charttime").alias("last_charttime")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed_table.upsert(batch, output_path, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(apply)
                    .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def read_lab_event_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Current lab totals: ``subject_id, itemid, events, valuenum_sum, last_charttime``."""
    return keyed_table.read_latest(spark, output_path, ["subject_id", "itemid"]).select(
        "subject_id", "itemid", "events", "valuenum_sum", "last_charttime")


def start_labs_after_orders(spark: SparkSession, prescriptions_path: str, labevents_path: str, output_path: str,
                            checkpoint_path: str, hours: int = 48, late_days: int = 30,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Link each drug order to the patient's lab results of the next ``hours`` while both arrive.

    It does not matter which of the two comes first. Rows up to ``late_days``
    older than the newest of their stream still find all partners; rows that
    can find none any more are forgotten. A pair is written once, also after a
    stop and restart. Both sides meet by patient and day, so the waiting rows
    of a patient with very many events are spread over tasks. An order waits
    once for each day it can meet results of: one that ends at midnight does
    not wait on the day after.
    """
    prefer_rocksdb_state(spark)
    delay, wait = f"{late_days * 24 + 1} hours", F.make_dt_interval(hours=F.lit(hours))
    last_moment = F.col("startdate") + wait - F.expr("INTERVAL '0.000001' SECOND")
    day = lambda time: F.unix_date(F.to_date(time))
    # Watermarks need times with a zone; these are read as UTC, which has no summer time.
    moment = lambda time: F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time)))
    orders = read_event_stream(spark, prescriptions_path, "prescriptions", max_files_per_trigger) \
        .where("subject_id is not null and startdate is not null") \
        .select(F.col("row_id").alias("order_row_id"), "subject_id", "drug", "startdate",
                moment("startdate").alias("ordered"), F.explode(F.sequence(day("startdate"), day(last_moment))).alias("day")) \
        .withWatermark("ordered", delay)
    labs = read_event_stream(spark, labevents_path, "labevents", max_files_per_trigger) \
        .where("subject_id is not null and charttime is not null") \
        .select(F.col("row_id").alias("lab_row_id"), F.col("subject_id").alias("lab_subject"), day("charttime").alias("lab_day"),
                moment("charttime").alias("charted"), "itemid", "charttime", "valuenum", "flag").withWatermark("charted", delay)
    pairs = orders.join(labs, (F.col("subject_id") == F.col("lab_subject")) & (F.col("day") == F.col("lab_day"))
                        & (F.col("charted") >= F.col("ordered")) & (F.col("charted") < F.col("ordered") + wait))
    writer = pairs.select("order_row_id", "lab_row_id", "subject_id", "drug", "startdate", "itemid", "charttime", "valuenum", "flag") \
        .writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def streaming_labs_after_orders(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Lab results of the two days after each drug order, linked from both streams once they have caught up."""
    folder = folder or scratch_dir(spark, "streaming_labs_after_orders")
    out = os.path.join(folder, "pairs")
    start_labs_after_orders(spark, table_path(data_dir, "prescriptions"), table_path(data_dir, "labevents"), out,
                            os.path.join(folder, "checkpoint"))
    return spark.read.parquet(out)


def streaming_index_dates(spark: SparkSession, data_dir: str,
                          folder: str | None = None) -> DataFrame:
    """Index dates maintained from the chart event stream, read once it has caught up."""
    folder = folder or scratch_dir(spark, "streaming_index_dates")
    out, ckpt = os.path.join(folder, "index_dates"), os.path.join(folder, "checkpoint")
    start_index_dates(spark, Tables(spark, data_dir).patients,
                      table_path(data_dir, "chartevents"), out, ckpt)
    return read_index_dates(spark, out)


def streaming_lab_event_counts(spark: SparkSession, data_dir: str,
                               folder: str | None = None) -> DataFrame:
    """Lab totals maintained from the lab result stream, read once it has caught up."""
    folder = folder or scratch_dir(spark, "streaming_lab_counts")
    out, ckpt = os.path.join(folder, "lab_counts"), os.path.join(folder, "checkpoint")
    start_lab_event_counts(spark, table_path(data_dir, "labevents"), out, ckpt)
    return read_lab_event_counts(spark, out)


def feature_table_refresh(spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 3) -> DataFrame:
    """Lab and drug features brought up to date batch by batch, read after the last one.

    The rows of the three tables are dealt into batches by a hash, so
    corrections come before, with and after their orders.
    """
    folder = folder or scratch_dir(spark, "feature_table")
    t = Tables(spark, data_dir)
    part = lambda df, key, k: df.where(F.pmod(F.xxhash64(key), F.lit(batches)) == k)
    feature_table.create(spark, folder)
    for k in range(batches):
        feature_table.apply_batch(spark, folder, k, part(t.labevents, "row_id", k), part(t.prescriptions, "row_id", k),
                                  part(t.dose_corrections, "noted_at", k))
    return feature_table.read_features(spark, folder)


# Reference SQL (DuckDB): what each stream's table holds once all input arrived.

STREAMING_LABS_AFTER_ORDERS_SQL = """
SELECT p.row_id AS order_row_id, l.row_id AS lab_row_id, p.subject_id, p.drug, p.startdate, l.itemid, l.charttime, l.valuenum, l.flag
FROM prescriptions p JOIN labevents l ON l.subject_id = p.subject_id
     AND l.charttime >= p.startdate AND l.charttime < p.startdate + INTERVAL 48 HOUR"""

FEATURE_TABLE_REFRESH_SQL = sq.cte("labx", "rxmax") + """,
fixes AS (
    SELECT row_id, featurevalue FROM dose_corrections WHERE featurevalue IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY noted_at DESC, featurevalue DESC) = 1),
doses AS (
    SELECT r.subject_id, r.drug,
           coalesce(f.featurevalue, CASE WHEN m.max_dose > 0 THEN r.dose / m.max_dose ELSE r.dose END) AS featurevalue
    FROM rxdose r LEFT JOIN rxmax m ON m.unit = r.unit LEFT JOIN fixes f ON f.row_id = r.row_id)
SELECT subject_id, 'lab:' || CAST(itemid AS VARCHAR) AS feature, sum(featurevalue) AS value
FROM labx WHERE subject_id IS NOT NULL AND itemid IS NOT NULL GROUP BY subject_id, itemid
UNION ALL
SELECT subject_id, 'rx:' || drug, sum(featurevalue) FROM doses
WHERE drug IS NOT NULL AND featurevalue IS NOT NULL GROUP BY subject_id, drug"""

STREAMING_INDEX_DATES_SQL = sq.cte("idx") + """
SELECT row_id, subject_id, expire_flag, index_date FROM idx"""

STREAMING_LAB_EVENT_COUNTS_SQL = """
SELECT subject_id, itemid, count(*) AS events, sum(valuenum) AS valuenum_sum,
       max(charttime) AS last_charttime
FROM labevents WHERE subject_id IS NOT NULL AND itemid IS NOT NULL
GROUP BY subject_id, itemid"""
