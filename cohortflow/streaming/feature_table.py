"""Lab and drug features kept current as batches of results, orders and corrections arrive.

The stored table has one row per patient, feature and unit of measure: how
many values it holds and their unscaled sum. A batch becomes signed changes to
these rows. A new value adds to its row; a correction takes the value it
replaces out and puts the corrected one in. So only rows of patients in the
batch are read and written. The largest value of each unit is stored on its
own, and values are scaled by it when the table is read, which is how a new
maximum reaches old values without touching them.

Orders and corrections are kept by order, since either may come first. All
parts are keyed tables with one folder per batch. A batch that failed half-way
starts again from the state before it, and a finished one delivered again is
passed over.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import plain_number, unit_key
from cohortflow.operators.features import LAB, RX
from cohortflow.operators.measurements import MAX_BROADCAST_UNITS, latest_corrections
from cohortflow.operators.ordering import checked_broadcast
from cohortflow.session import stored
from cohortflow.streaming import keyed_table

#: The stored tables, their keys and all their columns.
STATE = {
    "sums": (["subject_id", "feature", "unit"], "subject_id long, feature string, unit string, values long, total double"),
    "units": (["family", "unit"], "family string, unit string, largest double"),
    "orders": (["row_id"], "row_id long, subject_id long, drug string, unit string, dose double"),
    "corrections": (["row_id"], "row_id long, noted_at timestamp_ntz, fix double"),
}
FINISHED = "finished"
BEFORE_ALL = -1


def _path(folder: str, table: str) -> str:
    return os.path.join(folder, table)


def create(spark: SparkSession, folder: str) -> None:
    """Start an empty feature table in a new folder."""
    for table, (_, columns) in STATE.items():
        keyed_table.upsert(spark.createDataFrame([], columns), _path(folder, table), BEFORE_ALL)


def _state(spark: SparkSession, folder: str, table: str, batch: int | None = None) -> DataFrame:
    return keyed_table.read_latest(spark, _path(folder, table), STATE[table][0], before=batch)


def _order_changes(orders: DataFrame, corrections: DataFrame, known: DataFrame, known_fixes: DataFrame) -> DataFrame:
    """Signed values ``subject_id, feature, unit, sign, value`` from new orders and new corrections.

    Only orders that are new or newly corrected take part. What an order
    counted for is taken out, and what it counts for now is put in.
    """
    news = corrections.select("row_id", F.struct("noted_at", "fix").alias("new_fix"))
    asked = orders.select("row_id").union(corrections.select("row_id")).distinct()
    affected = orders.withColumn("is_new", F.lit(True)) \
        .unionByName(known.join(corrections, "row_id", "left_semi").withColumn("is_new", F.lit(False)))
    fixes = known_fixes.join(asked, "row_id", "left_semi").select("row_id", F.struct("noted_at", "fix").alias("old_fix"))
    rows = affected.join(fixes, "row_id", "left").join(news, "row_id", "left")

    def counted(sign: int, fix):
        # A corrected dose is final; it is no longer scaled by its unit.
        return F.struct(F.lit(sign).alias("sign"), F.when(fix.isNull(), F.col("unit")).alias("unit"),
                        F.coalesce(fix["fix"], "dose").alias("value"))

    before = F.when(~F.col("is_new"), counted(-1, F.col("old_fix")))
    after = counted(1, F.greatest("old_fix", "new_fix"))
    return rows.where("drug is not null").select("subject_id", F.concat(F.lit(RX), "drug").alias("feature"), F.explode(F.array(before, after)).alias("c")) \
        .select("subject_id", "feature", "c.unit", "c.sign", "c.value").where("value is not null")


def apply_batch(spark: SparkSession, folder: str, batch: int, labs: DataFrame, prescriptions: DataFrame, corrections: DataFrame) -> bool:
    """Bring the feature table up to date with one batch; False if it was finished before.

    ``batch`` numbers the batches in the order of their first delivery. Each
    may hold any rows of the three tables, but a row belongs to one batch only.
    """
    if batch in keyed_table.batches(spark, _path(folder, FINISHED)):
        return False
    results = labs.where("valuenum is not null").select("subject_id", "itemid", unit_key("valueuom").alias("unit"), "valuenum")
    orders = stored(prescriptions.select("row_id", "subject_id", "drug", unit_key("form_unit_disp").alias("unit"),
                                         plain_number("form_val_disp").alias("dose")))
    latest = latest_corrections(corrections, with_time=True).withColumnRenamed("featurevalue", "fix")
    known_fixes = _state(spark, folder, "corrections", batch)

    rx = _order_changes(orders, latest, _state(spark, folder, "orders", batch), known_fixes)
    lab = results.where("itemid is not null and unit is not null").select(
        "subject_id", F.concat(F.lit(LAB), F.col("itemid").cast("string")).alias("feature"), "unit", F.lit(1).alias("sign"), F.col("valuenum").alias("value"))
    changes = stored(lab.unionByName(rx).where("subject_id is not null").groupBy("subject_id", "feature", "unit").agg(
        F.sum("sign").alias("values"), F.sum(F.col("sign") * F.col("value")).alias("total")))
    same = lambda a, b, keys: reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])
    old = _state(spark, folder, "sums", batch)
    now = old.join(changes, same(old, changes, STATE["sums"][0]), "left_semi").unionByName(changes) \
        .groupBy("subject_id", "feature", "unit").agg(F.sum("values").alias("values"), F.sum("total").alias("total"))

    amounts = results.select(F.lit(LAB).alias("family"), "unit", F.col("valuenum").alias("largest")).union(
        orders.where("dose is not null").select(F.lit(RX), "unit", "dose"))
    units = amounts.union(_state(spark, folder, "units", batch)).where("unit is not null").groupBy("family", "unit").agg(F.max("largest").alias("largest"))
    fixes = known_fixes.join(latest, "row_id", "left_semi").unionByName(latest).groupBy("row_id").agg(F.max(F.struct("noted_at", "fix")).alias("best"))

    for table, rows in {"sums": now, "units": units, "orders": orders, "corrections": fixes.select("row_id", "best.*")}.items():
        keyed_table.upsert(rows, _path(folder, table), batch)
    keyed_table.upsert(spark.createDataFrame([(batch,)], "number long"), _path(folder, FINISHED), batch)
    return True


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """The current features: ``subject_id, feature, value``.

    ``lab:<itemid>`` and ``rx:<drug>`` hold a patient's summed normalized
    values. Lab values without a positive maximum of their unit don't count;
    doses then count unscaled.
    """
    units, _ = checked_broadcast(_state(spark, folder, "units"), MAX_BROADCAST_UNITS)
    family = F.when(F.startswith("feature", F.lit(LAB)), LAB).otherwise(RX)
    value = F.when(F.col("largest") > 0, F.col("total") / F.col("largest")).when(F.col("family") == RX, F.col("total"))
    return _state(spark, folder, "sums").where("values > 0").withColumn("family", family).join(units, ["family", "unit"], "left") \
        .select("subject_id", "feature", value.alias("value")).where("value is not null") \
        .groupBy("subject_id", "feature").agg(F.sum("value").alias("value"))
