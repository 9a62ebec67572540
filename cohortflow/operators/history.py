"""Features from what was known before a patient's index date.

A model trained on events after the index date looks ahead. These operators
take only events of the cohort's windowed stays that happened strictly before
it. Events find their patient through the stay, not through their own
``subject_id``. Stays are reduced to one row per stay and patient (and index
date) before the large event tables meet them, so no event row is multiplied
by repeated patient, stay or diagnosis rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import SEPSIS_CODES, stay_id
from cohortflow.operators import features as fe
from cohortflow.operators.stays import sepsis_rows


def stay_ends(cohort: DataFrame, windowed: DataFrame) -> DataFrame:
    """``hadm_id, subject_id, until`` of each windowed stay of a cohort patient.

    ``until`` is the patient's latest index date: an event before it is
    before the index date of at least one of the patient's cohort rows.
    """
    dates = cohort.where("subject_id is not null and index_date is not null") \
        .groupBy("subject_id").agg(F.max("index_date").alias("until"))
    return windowed.where("hadm_id is not null").select("hadm_id", "subject_id").distinct().join(dates, "subject_id")


def windowed_event_features(cohort: DataFrame, windowed: DataFrame, labs: DataFrame, doses: DataFrame) -> DataFrame:
    """Summed lab and drug values before the index date: ``subject_id, feature, value``.

    ``labs`` are normalized results with ``charttime``, ``doses`` normalized
    orders with ``startdate``. Rows without time, stay, name or value are
    skipped.
    """
    lab = labs.select(stay_id("hadm_id").alias("hadm_id"), F.col("charttime").alias("at"),
                      F.concat(F.lit(fe.LAB), F.col("itemid").cast("string")).alias("feature"), "featurevalue")
    rx = doses.select("hadm_id", F.col("startdate").alias("at"), F.concat(F.lit(fe.RX), "drug").alias("feature"), "featurevalue")
    events = lab.unionByName(rx).where("feature is not null and featurevalue is not null")
    return events.join(stay_ends(cohort, windowed), "hadm_id").where("at < until") \
        .groupBy("subject_id", "feature").agg(F.sum("featurevalue").alias("value"))


def chart_event_features(cohort: DataFrame, windowed: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Count, range, mean and last value of each bedside measurement before the index date.

    One row per ``subject_id`` and ``itemid``. An observation stored again
    (same patient, item, time and value) counts once. The last value is the
    one charted latest, the greatest if there are several.
    """
    events = chartevents.where(F.col("itemid").isNotNull() & (F.abs("valuenum") < float("inf"))) \
        .select("hadm_id", "itemid", "charttime", "valuenum")
    seen = events.join(stay_ends(cohort, windowed), "hadm_id").where("charttime < until") \
        .select("subject_id", "itemid", "charttime", "valuenum").distinct()
    return seen.groupBy("subject_id", "itemid").agg(
        F.count(F.lit(1)).alias("observations"), F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value"),
        F.avg("valuenum").alias("mean_value"), F.max(F.struct("charttime", "valuenum"))["valuenum"].alias("last_value"))


def sepsis_examples(cohort: DataFrame, windowed: DataFrame, diagnoses: DataFrame, codes=SEPSIS_CODES) -> DataFrame:
    """``row_id, subject_id, label`` of cohort rows with an outcome, an index date and a windowed sepsis stay."""
    septic = windowed.join(sepsis_rows(diagnoses, codes), "hadm_id", "left_semi").select("subject_id")
    return cohort.where("expire_flag in (0, 1) and index_date is not null").join(septic, "subject_id", "left_semi") \
        .select("row_id", "subject_id", F.col("expire_flag").cast("double").alias("label"))


def sepsis_feature_tuples(cohort: DataFrame, windowed: DataFrame, diagnoses: DataFrame, labs: DataFrame, doses: DataFrame,
                          procedure_counts: DataFrame, codes=SEPSIS_CODES) -> DataFrame:
    """Features of the cohort's sepsis stays, without look-ahead: ``subject_id, feature, value``.

    Labs repeat for every cohort row, stay row and sepsis diagnosis they
    belong to, as the lab extract of these stays does; equal doses of a drug
    count once. ``labs`` carry ``charttime`` and ``doses`` ``startdate``, which
    must lie before the index date of the cohort row.
    """
    dates = cohort.where("index_date is not null").groupBy("subject_id", "index_date").agg(F.count(F.lit(1)).alias("_rows"))
    stays = windowed.where("hadm_id is not null").groupBy("hadm_id", "subject_id").agg(F.count(F.lit(1)).alias("_stays")) \
        .join(sepsis_rows(diagnoses, codes), "hadm_id").join(dates, "subject_id") \
        .select("hadm_id", "subject_id", "index_date", (F.col("_rows") * F.col("_stays") * F.col("sepsis_rows")).alias("weight"))
    lab = labs.where("featurevalue is not null").select(
        stay_id("hadm_id").alias("hadm_id"), "charttime", "itemid", "featurevalue") \
        .join(stays, "hadm_id").where("charttime < index_date") \
        .select("subject_id", "itemid", (F.col("featurevalue") * F.col("weight")).alias("featurevalue"))
    rx = doses.where("featurevalue is not null").select("hadm_id", "startdate", "drug", "featurevalue") \
        .join(stays, "hadm_id").where("startdate < index_date").select("subject_id", "drug", "featurevalue").distinct()
    return fe.merge_features(fe.feature_tuples(lab, rx, procedure_counts, fe.patient_extract(cohort)))
