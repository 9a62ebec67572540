"""Cohort selection: index dates, the observation window, ages and bands.

Each patient gets an index date (last chart time for survivors, death date
minus 30 days for the dead). Hospital stays in the 2000 days up to that date
form the observation window. Ages at first admission are banded, newborns
and patients without any stay are removed, and what is left is the cohort.

Per-patient facts are always aggregated from the event tables *before* they
are joined to patients (map-side partial aggregation, one row per subject),
so a patient with a very large share of chart events or stays never becomes
one oversized join group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import (
    SEPSIS_CODES,
    age_group,
    age_group_indicator,
    age_in_years,
    gender_indicator,
    minus_days,
    parse_date_text,
)

GAP_DAYS = 30
WINDOW_DAYS = 2000


def last_chart_times(chartevents: DataFrame) -> DataFrame:
    """Latest non-NULL chart time per subject (``subject_id``, ``last_charttime``)."""
    return (chartevents.where(F.col("subject_id").isNotNull() & F.col("charttime").isNotNull())
                       .groupBy("subject_id")
                       .agg(F.max("charttime").alias("last_charttime")))


def last_chart_time(patients: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Latest chart time of each surviving patient row.

    Survivors (``expire_flag`` 0) with at least one timed chart event get a
    row; every chart event counts, whatever its stay or storage time.
    """
    survivors = patients.where(F.col("expire_flag") == 0).select("row_id", "subject_id")
    return survivors.join(last_chart_times(chartevents), "subject_id").select(
        "row_id", "subject_id", "last_charttime")


def index_date_column(expire_flag, last_charttime, dod, gap_days: int = GAP_DAYS):
    """Index date of one patient row from its flag, last chart time and dod text."""
    return (F.when(F.col(expire_flag) == 0, F.col(last_charttime))
             .when(F.col(expire_flag) == 1, minus_days(parse_date_text(dod), gap_days)))


def with_index_date(patients: DataFrame, chartevents: DataFrame,
                    gap_days: int = GAP_DAYS) -> DataFrame:
    """Patients with an ``index_date`` column added.

    Survivors: latest chart time (NULL without chart events). The dead: the
    parsed death date minus ``gap_days`` whole days, time of day kept. Any
    other flag, or unparseable death text, gives NULL.
    """
    joined = patients.join(last_chart_times(chartevents), "subject_id", "left")
    return joined.select(
        *patients.columns,
        index_date_column("expire_flag", "last_charttime", "dod", gap_days).alias("index_date"))


def index_date(patients: DataFrame, chartevents: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row per patient row: ``row_id, subject_id, expire_flag, index_date``."""
    return with_index_date(patients, chartevents, gap_days).select(
        "row_id", "subject_id", "expire_flag", "index_date")


def _window_bounds(indexed: DataFrame, days: int) -> DataFrame:
    """Distinct (subject, window) pairs of patients that have an index date."""
    return (indexed.where(F.col("index_date").isNotNull())
                   .select("subject_id", F.col("index_date").alias("_hi"))
                   .distinct()
                   .withColumn("_lo", minus_days("_hi", days)))


def _in_window(admissions: DataFrame, bounds: DataFrame):
    return ((admissions["subject_id"] == bounds["subject_id"])
            & (admissions["admittime"] >= bounds["_lo"])
            & (admissions["admittime"] <= bounds["_hi"]))


def observation_window(admissions: DataFrame, indexed: DataFrame,
                       days: int = WINDOW_DAYS) -> DataFrame:
    """Stays admitted in the ``days`` up to and including a patient's index date.

    ``indexed`` is the output of ``with_index_date`` (or ``index_date``). An
    admission is kept once if any patient row with its subject has a window
    containing its admission time; both ends are included. This is a semi
    join on ``subject_id`` with the range as a join condition, so each stay is
    tested only against its own patient's windows.
    """
    bounds = _window_bounds(indexed, days)
    return admissions.join(bounds, _in_window(admissions, bounds), "left_semi")


def removed_admissions(admissions: DataFrame, indexed: DataFrame,
                       days: int = WINDOW_DAYS) -> DataFrame:
    """Stays the observation window drops, with the reason.

    ``no_index_date`` when no patient row of the subject has an index date,
    or subject or admission time is NULL; ``outside_window`` otherwise.
    Together with ``observation_window`` this partitions the admissions.
    """
    bounds = _window_bounds(indexed, days)
    dropped = admissions.join(bounds, _in_window(admissions, bounds), "left_anti")
    has_index = bounds.select("subject_id").distinct().withColumn("_has_index", F.lit(True))
    labelled = dropped.join(has_index, "subject_id", "left")
    reason = F.when(
        F.col("_has_index").isNull() | F.col("admittime").isNull(), "no_index_date"
    ).otherwise("outside_window")
    return labelled.select("row_id", "subject_id", "hadm_id", "admittime", reason.alias("reason"))


def first_admission(patients: DataFrame, windowed: DataFrame) -> DataFrame:
    """Earliest windowed admission time of each patient row that has one."""
    first = (windowed.where(F.col("subject_id").isNotNull())
                     .groupBy("subject_id").agg(F.min("admittime").alias("first_admittime")))
    return patients.join(first, "subject_id").select("row_id", "subject_id", "first_admittime")


def first_admissions_all(admissions: DataFrame) -> DataFrame:
    """Earliest admission time per subject over all stays."""
    return (admissions.where(F.col("subject_id").isNotNull() & F.col("admittime").isNotNull())
                      .groupBy("subject_id").agg(F.min("admittime").alias("first_admittime")))


def first_admit_age(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Age in years at first admission, over all stays.

    One row per patient row with a timed admission. Ages are calendar days
    from birth over 365.242, rounded to 2 places; the day count grows with the
    admission time, so the age of the first stay is the smallest. Masked ages
    of the very old (around 300) are kept as they are.
    """
    joined = patients.join(first_admissions_all(admissions), "subject_id")
    return joined.select("row_id", "subject_id", "dob", "first_admittime",
                         age_in_years("dob", "first_admittime").alias("first_admit_age"))


def with_age_groups(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Patients with ``age``, ``age_group`` and ``age_group_indicator`` added."""
    joined = patients.join(first_admissions_all(admissions), "subject_id", "left")
    age = age_in_years("dob", "first_admittime")
    band = age_group(age, F.col("first_admittime").isNotNull())
    return joined.select(*patients.columns, age.alias("age"), band.alias("age_group")) \
        .withColumn("age_group_indicator", age_group_indicator("age_group"))


def age_groups(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Band each patient's first-admission age and code it 0 to 6."""
    return with_age_groups(patients, admissions).select(
        "row_id", "subject_id", "age", "age_group", "age_group_indicator")


def gender_indicators(patients: DataFrame) -> DataFrame:
    """``row_id, subject_id, gender, gender_indicator`` with gender as stored."""
    return patients.select("row_id", "subject_id", "gender",
                           gender_indicator("gender").alias("gender_indicator"))


def exclude_neonates(banded: DataFrame) -> DataFrame:
    """Drop rows whose age band is ``neonate`` (any case) or NULL (no stay at all)."""
    return banded.where(F.lower(F.rtrim("age_group")) != "neonate")


def cohort_patients(patients: DataFrame, admissions: DataFrame, chartevents: DataFrame,
                    gap_days: int = GAP_DAYS, days: int = WINDOW_DAYS,
                    indexed: DataFrame | None = None,
                    windowed: DataFrame | None = None) -> DataFrame:
    """The study cohort with its derived columns.

    Patients whose age band is NULL (no stay at all) or ``neonate`` are
    removed; patients without an index date or flag stay in. Columns:
    ``row_id, subject_id, gender, dob, expire_flag, first_admittime,
    age_group, age_group_indicator, index_date, gender_indicator``, where
    ``first_admittime`` is over windowed stays only.
    """
    if indexed is None:
        indexed = with_index_date(patients, chartevents, gap_days)
    if windowed is None:
        windowed = observation_window(admissions, indexed, days)
    first_windowed = (windowed.where(F.col("subject_id").isNotNull())
                              .groupBy("subject_id")
                              .agg(F.min("admittime").alias("first_admittime")))
    banded = exclude_neonates(with_age_groups(indexed, admissions))
    joined = banded.join(first_windowed, "subject_id", "left")
    return joined.select(
        "row_id", "subject_id", "gender", "dob", "expire_flag", "first_admittime",
        "age_group", "age_group_indicator", "index_date",
        gender_indicator("gender").alias("gender_indicator"))


def age_group_histogram(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Patients per age band before newborns are removed; NULL is its own band."""
    return (with_age_groups(patients, admissions)
            .groupBy("age_group").agg(F.count(F.lit(1)).alias("patients")))


#: The steps of patient selection, in order.
SELECTION_STEPS = ("all", "admitted", "not_newborn", "outcome_known", "index_date_known", "windowed_stay", "sepsis_stay")


def cohort_attrition(indexed: DataFrame, admissions: DataFrame, windowed: DataFrame, diagnoses: DataFrame,
                     codes=SEPSIS_CODES) -> DataFrame:
    """How many patient rows, and deaths, remain after each selection step.

    Returns ``step, criterion, patients, deaths, removed``, always one row per
    step. Every patient row gets the number of steps it passes, and one
    aggregation counts them all.
    """
    septic = sepsis_diagnoses(diagnoses, codes).select("hadm_id").distinct().withColumn("_septic", F.lit(True))
    stays = windowed.select("subject_id", "hadm_id").join(septic, "hadm_id", "left") \
        .groupBy("subject_id").agg(F.coalesce(F.max("_septic"), F.lit(False)).alias("_septic"))
    rows = with_age_groups(indexed, admissions).join(stays, "subject_id", "left")
    tests = [F.col("age_group").isNotNull(), F.col("age_group") != "neonate", F.col("expire_flag").isin(0, 1),
             F.col("index_date").isNotNull(), F.col("_septic").isNotNull(), F.col("_septic")]
    # The first test that a row fails, or that has no answer, is where it leaves.
    passed = F.coalesce(*[F.when(~F.coalesce(test, F.lit(False)), n) for n, test in enumerate(tests, 1)],
                        F.lit(len(SELECTION_STEPS)))
    steps = range(1, len(SELECTION_STEPS) + 1)
    counts = rows.select(passed.alias("_passed"), "expire_flag").agg(
        *[F.count_if(F.col("_passed") >= k).alias(f"n{k}") for k in steps],
        *[F.count_if((F.col("_passed") >= k) & (F.col("expire_flag") == 1)).alias(f"d{k}") for k in steps])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(k).alias("step"), F.lit(SELECTION_STEPS[k - 1]).alias("criterion"), F.col(f"n{k}").alias("patients"),
        F.col(f"d{k}").alias("deaths"), (F.col(f"n{max(1, k - 1)}") - F.col(f"n{k}")).alias("removed")) for k in steps])))


def sepsis_diagnoses(diagnoses: DataFrame, codes=SEPSIS_CODES, negate: bool = False) -> DataFrame:
    """Diagnosis rows whose code is (or with ``negate`` is not) in ``codes``.

    Codes compare exactly as stored text; a NULL code passes neither test.
    """
    in_codes = F.col("icd9_code").isin(list(codes))
    cond = (F.col("icd9_code").isNotNull() & ~in_codes) if negate else in_codes
    return diagnoses.where(cond)


def code_row_count(diagnoses: DataFrame, codes=SEPSIS_CODES) -> DataFrame:
    """One row, ``rows``: the number of diagnosis rows carrying one of ``codes``."""
    return sepsis_diagnoses(diagnoses, codes).agg(F.count(F.lit(1)).alias("rows"))


def patient_diagnoses(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Every diagnosis linked to its stay and patient (all stays, no window).

    Columns: ``subject_id, hadm_id, admittime, diagnosis_row_id, icd9_code``.
    NULL keys match nothing and repeated keys multiply rows.
    """
    p = patients.select("subject_id")
    a = admissions.select("subject_id", "hadm_id", "admittime")
    d = diagnoses.select("hadm_id", F.col("row_id").alias("diagnosis_row_id"), "icd9_code")
    return p.join(a, "subject_id").join(d, "hadm_id").select(
        "subject_id", "hadm_id", "admittime", "diagnosis_row_id", "icd9_code")


def diagnosed_patient_count(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                            codes=SEPSIS_CODES, negate: bool = False,
                            approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct patients linked through any stay to a matching diagnosis.

    Semi joins carry only keys: matching stays, then their subjects, then the
    subjects that are patients. With ``approximate`` the final distinct count
    is a HyperLogLog++ sketch merged across tasks instead of a shuffle of
    every subject id. One row with column ``patients``.
    """
    stays = sepsis_diagnoses(diagnoses, codes, negate).select("hadm_id")
    subjects = (admissions.join(stays, "hadm_id", "left_semi").select("subject_id"))
    matched = patients.select("subject_id").join(subjects, "subject_id", "left_semi")
    if approximate:
        return matched.agg(F.approx_count_distinct("subject_id", rsd).cast("bigint").alias("patients"))
    return matched.agg(F.count_distinct("subject_id").alias("patients"))
