"""Events of the cohort's windowed sepsis stays.

A stay qualifies when it is in the observation window of a cohort patient
and carries a sepsis diagnosis. Procedure counts multiply by the number of
cohort rows of the patient and by the number of sepsis diagnosis rows of the
stay, exactly as a four-way join would. Instead of building that join
product, every side is first reduced to counts per key, and the counts are
multiplied:

    count(subject, code) = sum over stays h of
        stay_weight(h) * sepsis_rows(h) * procedures(h, subject, code)

Procedure rows meet one row per stay and are summed afterwards, so a patient
with many stays, or a stay with many diagnoses, never multiplies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import SEPSIS_CODES, minus_days, stay_id
from cohortflow.operators.cohort import WINDOW_DAYS, sepsis_diagnoses


def stay_weights(cohort: DataFrame, windowed: DataFrame) -> DataFrame:
    """Cohort combinations per windowed stay (``hadm_id, subject_id, stay_weight``).

    ``stay_weight`` counts (cohort row, windowed admission row) pairs that
    share the subject and point at the stay.
    """
    rows_per_subject = cohort.groupBy("subject_id").agg(F.count(F.lit(1)).alias("_cohort_rows"))
    stays = (windowed.where(F.col("hadm_id").isNotNull())
                     .groupBy("hadm_id", "subject_id").agg(F.count(F.lit(1)).alias("_adm_rows")))
    return stays.join(rows_per_subject, "subject_id").select(
        "hadm_id", "subject_id", (F.col("_adm_rows") * F.col("_cohort_rows")).alias("stay_weight"))


def sepsis_rows(diagnoses: DataFrame, codes=SEPSIS_CODES) -> DataFrame:
    """Number of sepsis diagnosis rows per stay (``hadm_id``, ``sepsis_rows``)."""
    return (sepsis_diagnoses(diagnoses, codes).where(F.col("hadm_id").isNotNull())
            .groupBy("hadm_id").agg(F.count(F.lit(1)).alias("sepsis_rows")))


def sepsis_stay_weights(cohort: DataFrame, windowed: DataFrame, diagnoses: DataFrame,
                        codes=SEPSIS_CODES, fan_out: bool = True) -> DataFrame:
    """Multiplicity of each qualifying stay per subject (``hadm_id, subject_id, weight``).

    With ``fan_out`` the weight also multiplies by the stay's sepsis rows;
    without it a stay with any sepsis row counts once.
    """
    w = stay_weights(cohort, windowed).join(sepsis_rows(diagnoses, codes), "hadm_id")
    factor = F.col("sepsis_rows") if fan_out else F.lit(1)
    return w.select("hadm_id", "subject_id", (F.col("stay_weight") * factor).alias("weight"))


def _procedure_weights(cohort, windowed, diagnoses, procedures, codes, fan_out) -> DataFrame:
    # One weight per stay: stays of several subjects add up, since the
    # procedure rows join on the stay alone.
    per_stay = (sepsis_stay_weights(cohort, windowed, diagnoses, codes, fan_out)
                .groupBy("hadm_id").agg(F.sum("weight").alias("weight")))
    procs = procedures.where(F.col("hadm_id").isNotNull()).select("hadm_id", "subject_id", "icd9_code")
    return procs.join(per_stay, "hadm_id").withColumnRenamed("weight", "_n")


def cohort_procedure_counts(cohort: DataFrame, windowed: DataFrame, diagnoses: DataFrame,
                            procedures: DataFrame, codes=SEPSIS_CODES,
                            fan_out: bool = True) -> DataFrame:
    """Procedures per patient and code in the cohort's windowed sepsis stays.

    ``featurecount`` is the number of (cohort row, windowed stay, sepsis
    diagnosis row, procedure row) combinations; with ``fan_out=False`` the
    sepsis rows of a stay count once. Keys are the procedure's own
    ``subject_id`` and ``icd9_code``; a NULL code is its own group.
    """
    w = _procedure_weights(cohort, windowed, diagnoses, procedures, codes, fan_out)
    return (w.groupBy("subject_id", "icd9_code")
             .agg(F.sum("_n").cast("bigint").alias("featurecount")))


def procedures_by_admission(cohort: DataFrame, windowed: DataFrame, diagnoses: DataFrame,
                            procedures: DataFrame, codes=SEPSIS_CODES) -> DataFrame:
    """The fan-out procedure counts kept per stay (``subject_id, icd9_code, hadm_id``)."""
    w = _procedure_weights(cohort, windowed, diagnoses, procedures, codes, True)
    return (w.groupBy("subject_id", "icd9_code", "hadm_id")
             .agg(F.sum("_n").cast("bigint").alias("featurecount")))


def _repeat(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row ``times`` times, inside the task that holds it."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))) \
             .drop("_copy")


def cohort_labs(cohort: DataFrame, windowed: DataFrame, diagnoses: DataFrame,
                labs: DataFrame, codes=SEPSIS_CODES) -> DataFrame:
    """Normalized lab rows of the cohort's windowed sepsis stays.

    ``labs`` carries ``featurevalue`` (see ``normalize_labs``). A lab row
    belongs to a stay when its trimmed ``hadm_id`` text is the stay id in
    decimal. One output row per combination, so a stay with two sepsis rows
    repeats its labs; rows are repeated after the join, never joined twice.
    """
    weights = sepsis_stay_weights(cohort, windowed, diagnoses, codes, True)
    lab = labs.select(stay_id("hadm_id").alias("hadm_id"),
                      F.col("row_id").alias("lab_row_id"), "itemid", "featurevalue") \
              .where(F.col("hadm_id").isNotNull())
    joined = lab.join(weights, "hadm_id")
    return _repeat(joined, "weight").select(
        "subject_id", "hadm_id", "lab_row_id", "itemid", "featurevalue")


def cohort_labs_in_window(cohort: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                          labs: DataFrame, codes=SEPSIS_CODES,
                          days: int = WINDOW_DAYS) -> DataFrame:
    """As ``cohort_labs``, with the look-back tested on each cohort row's own index date.

    Stays come from all admissions; a (cohort row, stay) pair qualifies when
    the stay's admission time lies from the row's index date minus ``days``
    to the index date. Cohort rows are first reduced to distinct (subject,
    index date) with a row count, so repeated patient rows do not multiply
    the range join.
    """
    bounds = (cohort.where(F.col("index_date").isNotNull())
                    .groupBy("subject_id", "index_date").agg(F.count(F.lit(1)).alias("_rows"))
                    .withColumn("_lo", minus_days("index_date", days)))
    a = admissions.where(F.col("hadm_id").isNotNull()).select("subject_id", "hadm_id", "admittime")
    cond = ((a["subject_id"] == bounds["subject_id"])
            & (a["admittime"] >= bounds["_lo"]) & (a["admittime"] <= bounds["index_date"]))
    pairs = (a.join(bounds, cond)
              .groupBy(a["hadm_id"], a["subject_id"]).agg(F.sum("_rows").alias("stay_weight")))
    weights = pairs.join(sepsis_rows(diagnoses, codes), "hadm_id").select(
        "hadm_id", "subject_id", (F.col("stay_weight") * F.col("sepsis_rows")).alias("weight"))
    lab = labs.select(stay_id("hadm_id").alias("hadm_id"),
                      F.col("row_id").alias("lab_row_id"), "itemid", "featurevalue") \
              .where(F.col("hadm_id").isNotNull())
    return _repeat(lab.join(weights, "hadm_id"), "weight").select(
        "subject_id", "hadm_id", "lab_row_id", "itemid", "featurevalue")


def cohort_prescriptions(cohort: DataFrame, windowed: DataFrame, diagnoses: DataFrame,
                         doses: DataFrame, codes=SEPSIS_CODES) -> DataFrame:
    """Distinct (subject, drug, normalized dose) of the cohort's windowed sepsis stays.

    ``doses`` carries ``featurevalue`` (see ``normalize_doses``). Only which
    stays qualify matters, so multiplicities are dropped before the join.
    """
    stays = sepsis_stay_weights(cohort, windowed, diagnoses, codes, False).select(
        "hadm_id", "subject_id")
    rx = (doses.where(F.col("featurevalue").isNotNull() & F.col("drug").isNotNull()
                      & F.col("hadm_id").isNotNull())
               .select("hadm_id", "drug", "featurevalue"))
    return rx.join(stays, "hadm_id").select("subject_id", "drug", "featurevalue").distinct()
