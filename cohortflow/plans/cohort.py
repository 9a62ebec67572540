"""Cohort jobs: index dates, the observation window, bands and profiles.

Each function takes a session and the folder holding the raw tables and
returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import cohort as co
from cohortflow.operators import profiling as pr
from cohortflow.plans import sql_common as sq
from cohortflow.plans.context import Clinical
from cohortflow.session import scratch_dir
from cohortflow.sources.files import snapshot_table
from cohortflow.sources.tables import SOURCE_TABLES, Tables, reported, typed_labevents, typed_patients

WINDOW_COLUMNS = ["row_id", "subject_id", "hadm_id", "admittime", "dischtime",
                  "admission_type", "hospital_expire_flag"]


def last_chart_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest chart time of each surviving patient."""
    t = Tables(spark, data_dir)
    return co.last_chart_time(t.patients, t.chartevents)


def index_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index date of every patient: last chart time, or death date minus 30 days."""
    t = Tables(spark, data_dir)
    return co.index_date(t.patients, t.chartevents)


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays admitted in the 2000 days up to each patient's index date."""
    return Clinical(spark, data_dir).windowed.select(*WINDOW_COLUMNS)


def removed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays the observation window drops, with the reason, for audit."""
    c = Clinical(spark, data_dir)
    return co.removed_admissions(c.tables.admissions, c.indexed)


def first_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest windowed admission time of each patient."""
    c = Clinical(spark, data_dir)
    return co.first_admission(c.tables.patients, c.windowed)


def first_admit_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in years at first admission over all stays."""
    t = Tables(spark, data_dir)
    return co.first_admit_age(t.patients, t.admissions)


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band and its 0-6 indicator for every patient."""
    t = Tables(spark, data_dir)
    return co.age_groups(t.patients, t.admissions)


def gender_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender coded 1 male, 0 female, NULL otherwise."""
    return co.gender_indicators(Tables(spark, data_dir).patients)


def cohort_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study cohort with derived columns; newborns and stay-less patients removed."""
    return Clinical(spark, data_dir).cohort


def age_group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per age band before newborns are removed."""
    t = Tables(spark, data_dir)
    return co.age_group_histogram(t.patients, t.admissions)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw source table."""
    t = Tables(spark, data_dir)
    return pr.table_row_counts({name: t.get(name) for name in SOURCE_TABLES})


def sepsis_diagnosis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis rows carrying a sepsis code."""
    return co.sepsis_diagnoses(Tables(spark, data_dir).diagnoses_icd)


def patient_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every diagnosis linked to its stay and patient."""
    t = Tables(spark, data_dir)
    return co.patient_diagnoses(t.patients, t.admissions, t.diagnoses_icd)


def sepsis_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients with a sepsis diagnosis in any stay."""
    t = Tables(spark, data_dir)
    return co.diagnosed_patient_count(t.patients, t.admissions, t.diagnoses_icd)


def other_code_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients with any non-sepsis diagnosis (overlaps the sepsis count)."""
    t = Tables(spark, data_dir)
    return co.diagnosed_patient_count(t.patients, t.admissions, t.diagnoses_icd, negate=True)


def sepsis_patient_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct sepsis patients."""
    t = Tables(spark, data_dir)
    return co.diagnosed_patient_count(t.patients, t.admissions, t.diagnoses_icd,
                                      approximate=True)


def admissions_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` admissions with the smallest row id."""
    adm = Tables(spark, data_dir).admissions.select(
        "row_id", "subject_id", "hadm_id", "admittime", "dischtime", "admission_type", "diagnosis")
    return pr.preview(adm, n, "row_id")


def mortality_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort death rate per age band and gender."""
    return pr.death_rates(Clinical(spark, data_dir).cohort, "age_group", "gender_indicator")


def sepsis_mortality_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rate per age band of cohort patients with a windowed sepsis stay."""
    c = Clinical(spark, data_dir)
    sepsis_stays = co.sepsis_diagnoses(c.tables.diagnoses_icd).select("hadm_id")
    subjects = c.windowed.join(sepsis_stays, "hadm_id", "left_semi").select("subject_id")
    septic = c.cohort.join(subjects, "subject_id", "left_semi")
    return pr.death_rates(septic, "age_group")


def patients_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with death dates converted from text; bad dates are flagged and their number logged."""
    return reported(typed_patients(Tables(spark, data_dir).patients), "valid_dod")


def labevents_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows with the stay id converted from text; bad ids are flagged and their number logged."""
    return reported(typed_labevents(Tables(spark, data_dir).labevents), "valid_hadm")


def windowed_admissions_snapshot(spark: SparkSession, data_dir: str,
                                 path: str | None = None) -> DataFrame:
    """Store the windowed admissions as a table and return the stored copy."""
    path = path or scratch_dir(spark, "windowed_admissions")
    return snapshot_table(observation_window(spark, data_dir), path)



# Reference SQL (DuckDB, raw tables as views) stating each job's result.

LAST_CHART_TIME_SQL = sq.cte("lastchart") + """
SELECT p.row_id, p.subject_id, lc.last_charttime
FROM patients p JOIN lastchart lc ON lc.subject_id = p.subject_id
WHERE p.expire_flag = 0"""

INDEX_DATE_SQL = sq.cte("idx") + "SELECT row_id, subject_id, expire_flag, index_date FROM idx"

OBSERVATION_WINDOW_SQL = sq.cte("win") + """
SELECT row_id, subject_id, hadm_id, admittime, dischtime, admission_type, hospital_expire_flag
FROM win"""

REMOVED_ADMISSIONS_SQL = sq.cte("win") + """
SELECT a.row_id, a.subject_id, a.hadm_id, a.admittime,
       CASE WHEN a.subject_id IS NULL OR a.admittime IS NULL OR NOT EXISTS (
                 SELECT 1 FROM idx p WHERE p.subject_id = a.subject_id
                   AND p.index_date IS NOT NULL)
            THEN 'no_index_date' ELSE 'outside_window' END AS reason
FROM admissions a WHERE a.row_id NOT IN (SELECT row_id FROM win)"""

FIRST_ADMISSION_SQL = sq.cte("win") + """
SELECT p.row_id, p.subject_id, min(w.admittime) AS first_admittime
FROM patients p JOIN win w ON w.subject_id = p.subject_id
GROUP BY p.row_id, p.subject_id"""

FIRST_ADMIT_AGE_SQL = """
SELECT p.row_id, p.subject_id, p.dob, min(a.admittime) AS first_admittime,
       min(round(date_diff('day', CAST(p.dob AS DATE), CAST(a.admittime AS DATE)) / 365.242, 2))
         AS first_admit_age
FROM patients p JOIN admissions a ON a.subject_id = p.subject_id
WHERE a.admittime IS NOT NULL
GROUP BY p.row_id, p.subject_id, p.dob"""

AGE_GROUPS_SQL = sq.cte("banded") + """
SELECT row_id, subject_id, age, age_group, age_group_indicator FROM banded"""

GENDER_INDICATOR_SQL = """
SELECT row_id, subject_id, gender,
       CAST(CASE lower(rtrim(gender)) WHEN 'm' THEN 1 WHEN 'f' THEN 0 END AS INTEGER)
         AS gender_indicator
FROM patients"""

COHORT_PATIENTS_SQL = sq.cte("cohort") + "SELECT * FROM cohort"

AGE_GROUP_HISTOGRAM_SQL = sq.cte("banded") + """
SELECT age_group, count(*) AS patients FROM banded GROUP BY age_group"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES)

SEPSIS_DIAGNOSIS_ROWS_SQL = f"""
SELECT row_id, subject_id, hadm_id, seq_num, icd9_code FROM diagnoses_icd
WHERE icd9_code IN {sq.SEPSIS_SQL}"""

PATIENT_DIAGNOSES_SQL = """
SELECT p.subject_id, a.hadm_id, a.admittime, d.row_id AS diagnosis_row_id, d.icd9_code
FROM patients p JOIN admissions a ON a.subject_id = p.subject_id
JOIN diagnoses_icd d ON d.hadm_id = a.hadm_id"""

SEPSIS_PATIENT_COUNT_SQL = f"""
SELECT count(DISTINCT p.subject_id) AS patients
FROM patients p JOIN admissions a ON a.subject_id = p.subject_id
JOIN diagnoses_icd d ON d.hadm_id = a.hadm_id
WHERE d.icd9_code IN {sq.SEPSIS_SQL}"""

OTHER_CODE_PATIENT_COUNT_SQL = f"""
SELECT count(DISTINCT p.subject_id) AS patients
FROM patients p JOIN admissions a ON a.subject_id = p.subject_id
JOIN diagnoses_icd d ON d.hadm_id = a.hadm_id
WHERE d.icd9_code IS NOT NULL AND d.icd9_code NOT IN {sq.SEPSIS_SQL}"""

ADMISSIONS_PREVIEW_SQL = """
SELECT row_id, subject_id, hadm_id, admittime, dischtime, admission_type, diagnosis
FROM admissions ORDER BY row_id LIMIT 100"""

MORTALITY_BY_AGE_GROUP_SQL = sq.cte("cohort") + """
SELECT age_group, gender_indicator, count(*) AS patients,
       count(*) FILTER (WHERE expire_flag = 1) AS deaths,
       (count(*) FILTER (WHERE expire_flag = 1)) / count(*) AS death_rate
FROM cohort GROUP BY age_group, gender_indicator"""

SEPSIS_MORTALITY_BY_AGE_GROUP_SQL = sq.cte("cohort", "sepsisdx") + """
SELECT age_group, count(*) AS patients,
       count(*) FILTER (WHERE expire_flag = 1) AS deaths,
       (count(*) FILTER (WHERE expire_flag = 1)) / count(*) AS death_rate
FROM cohort c WHERE EXISTS (
    SELECT 1 FROM win w JOIN sepsisdx d ON d.hadm_id = w.hadm_id
    WHERE w.subject_id = c.subject_id)
GROUP BY age_group"""

PATIENTS_TYPED_LOAD_SQL = f"""
SELECT row_id, subject_id, gender, dob, {sq.date_text('dod')} AS dod,
       {sq.date_text('dod_hosp')} AS dod_hosp, {sq.date_text('dod_ssn')} AS dod_ssn,
       expire_flag, (dod IS NULL OR ({sq.date_text('dod')}) IS NOT NULL) AS valid_dod
FROM patients"""

LABEVENTS_TYPED_LOAD_SQL = f"""
SELECT row_id, subject_id, {sq.int_text('hadm_id')} AS hadm_id, itemid, charttime, value,
       valuenum, valueuom, flag,
       (hadm_id IS NULL OR ({sq.int_text('hadm_id')}) IS NOT NULL) AS valid_hadm
FROM labevents"""

WINDOWED_ADMISSIONS_SNAPSHOT_SQL = OBSERVATION_WINDOW_SQL
