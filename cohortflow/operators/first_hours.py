"""Features of a hospital stay from its first hours, for a forecast made then.

Only what is known ``hours`` after admission counts: gender, age, type of
admission, and the values charted or measured until then. Measurements are
summed up by their lowest, highest and latest value, which a result stored
twice does not change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import DAYS_PER_YEAR, stay_id, strip_whitespace
from cohortflow.operators.ordering import checked_broadcast

HOURS = 48
#: Ages above this are masked in the records and taken as this one.
OLDEST = 90
#: Values further from the mean than this many deviations are taken as this far.
FARTHEST = 10.0
#: Feature names whose statistics are broadcast; more are joined by a shuffle.
MAX_BROADCAST_NAMES = 500_000


def _hours_after(c: str, hours: int) -> Column:
    return F.col(c) + F.make_dt_interval(hours=F.lit(hours))


def long_stays(admissions: DataFrame, cohort: DataFrame, hours: int = HOURS) -> DataFrame:
    """``row_id, subject_id, hadm_id, admittime, admission_type, label`` of stays to learn from.

    These are stays of cohort patients that last at least ``hours`` and have
    a known outcome; ``label`` is 1.0 for death in hospital.
    """
    lasting = F.col("dischtime") >= _hours_after("admittime", hours)
    return admissions.where(F.col("hospital_expire_flag").isin(0, 1) & lasting) \
        .join(cohort.select("subject_id"), "subject_id", "left_semi") \
        .select("row_id", "subject_id", "hadm_id", "admittime", "admission_type",
                F.col("hospital_expire_flag").cast("double").alias("label"))


def first_measurements(stays: DataFrame, chartevents: DataFrame, labevents: DataFrame, hours: int = HOURS) -> DataFrame:
    """Lowest, highest and latest value per stay and item: ``row_id, source, itemid, lowest, highest, latest``.

    ``source`` is ``chart`` or ``lab``. Times run from admission to before
    ``hours`` later. Rows without an item or a finite number are skipped; of
    values charted at the same latest time the greatest is taken. Events meet
    each stay and admission time once, however many rows of ``stays`` have it.
    """
    columns = ("hadm_id", "source", "itemid", "charttime", "valuenum")
    chart = chartevents.withColumn("source", F.lit("chart")).select(*columns)
    labs = labevents.withColumn("source", F.lit("lab")).withColumn("hadm_id", stay_id("hadm_id")).select(*columns)
    events = chart.unionByName(labs).where(F.col("itemid").isNotNull() & (F.abs("valuenum") < float("inf")))
    times = stays.where("hadm_id is not null").select("hadm_id", "admittime").distinct()
    early = (F.col("charttime") >= F.col("admittime")) & (F.col("charttime") < _hours_after("admittime", hours))
    found = events.join(times, "hadm_id").where(early).groupBy("hadm_id", "admittime", "source", "itemid").agg(
        F.min("valuenum").alias("lowest"), F.max("valuenum").alias("highest"),
        F.max(F.struct("charttime", "valuenum"))["valuenum"].alias("latest"))
    return stays.select("row_id", "hadm_id", "admittime").join(found, ["hadm_id", "admittime"]) \
        .select("row_id", "source", "itemid", "lowest", "highest", "latest")


def stay_tuples(stays: DataFrame, patients: DataFrame, measurements: DataFrame) -> DataFrame:
    """``row_id, feature, value, measured`` from what is known of a stay.

    ``patients`` gives ``gender_indicator`` and ``dob``; a patient with several
    rows counts as male if any says so, with the earliest birth date. Where
    ``measured`` is true, an absent feature is unknown, otherwise it is 0.
    """
    people = patients.groupBy("subject_id").agg(F.max("gender_indicator").alias("male"), F.min("dob").alias("dob"))
    age = F.datediff("admittime", "dob") / DAYS_PER_YEAR

    def named(name: Column, value: Column, measured: bool) -> Column:
        return F.struct(name.alias("feature"), value.cast("double").alias("value"), F.lit(measured).alias("measured"))

    known = stays.join(people, "subject_id", "left").select("row_id", F.inline(F.array(
        named(F.lit("demo:male"), F.col("male"), True),
        named(F.lit("demo:age"), F.least(age, F.lit(OLDEST)), True),
        named(F.concat(F.lit("type:"), F.upper(strip_whitespace("admission_type"))), F.lit(1), False))))
    item = F.concat_ws(":", "source", "itemid")
    values = measurements.select("row_id", F.inline(F.array(*[
        named(F.concat(item, F.lit(f":{part}")), F.col(part), True) for part in ("lowest", "highest", "latest")])))
    return known.unionByName(values).where("feature is not null and value is not null")


def feature_scales(tuples: DataFrame) -> DataFrame:
    """``feature, centre, scale`` of every usable feature in the tuples of the training stays.

    Measured features are centred, so that a stay without one counts as
    average. Those that do not vary, or too widely for a double, are left out.
    """
    spread = tuples.groupBy("feature", "measured").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
    return spread.where("not measured or (deviation > 0 and deviation < double('infinity'))").select(
        "feature", F.when(F.col("measured"), F.col("mean")).otherwise(0.0).alias("centre"),
        F.when(F.col("measured"), F.col("deviation")).otherwise(1.0).alias("scale"))


def scaled_tuples(tuples: DataFrame, scales: DataFrame) -> DataFrame:
    """``row_id, feature, value`` in deviations from the centre; features without a scale are dropped.

    ``scales`` is a stored table.
    """
    small, _ = checked_broadcast(scales, MAX_BROADCAST_NAMES, already_stored=True)
    far = (F.col("value") - F.col("centre")) / F.col("scale")
    return tuples.join(small, "feature").select(
        "row_id", "feature", F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), far)).alias("value"))
