"""Jobs over the cohort's windowed sepsis stays: procedures, labs and drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import profiling as pr
from cohortflow.operators import stays as st
from cohortflow.plans import sql_common as sq
from cohortflow.plans.context import Clinical
from cohortflow.session import scratch_dir
from cohortflow.sources.files import written_extract


def cohort_procedure_counts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write procedures per patient and code in windowed sepsis stays as CSV and return the rows read back."""
    return written_extract(Clinical(spark, data_dir).procedure_counts, path or scratch_dir(spark, "PROCEDURES_X"))


def cohort_procedure_counts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the procedure extract, with each procedure row counted once per stay."""
    c = Clinical(spark, data_dir)
    return st.cohort_procedure_counts(c.cohort, c.windowed, c.tables.diagnoses_icd,
                                      c.tables.procedures_icd, fan_out=False)


def procedures_by_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure counts of windowed sepsis stays, kept per stay."""
    c = Clinical(spark, data_dir)
    return st.procedures_by_admission(c.cohort, c.windowed, c.tables.diagnoses_icd,
                                      c.tables.procedures_icd)


def top_sepsis_procedures(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` procedure codes performed most often in windowed sepsis stays."""
    return pr.top_codes(Clinical(spark, data_dir).procedure_counts, k)


def cohort_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized lab rows of the cohort's windowed sepsis stays."""
    c = Clinical(spark, data_dir)
    return st.cohort_labs(c.cohort, c.windowed, c.tables.diagnoses_icd, c.normalized_labs)


def cohort_labs_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows of sepsis stays with the look-back tested on admission time."""
    c = Clinical(spark, data_dir)
    return st.cohort_labs_in_window(c.cohort, c.tables.admissions, c.tables.diagnoses_icd,
                                    c.normalized_labs)


def cohort_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drug and dose values given in windowed sepsis stays."""
    c = Clinical(spark, data_dir)
    return st.cohort_prescriptions(c.cohort, c.windowed, c.tables.diagnoses_icd,
                                   c.normalized_doses)


# Reference SQL (DuckDB): the plain multi-way joins the jobs are equal to.

COHORT_PROCEDURE_COUNTS_SQL = sq.cte("proccounts") + "SELECT * FROM proccounts"

COHORT_PROCEDURE_COUNTS_ONCE_SQL = sq.cte("cohort", "win", "sepsisdx") + """
SELECT pr.subject_id, pr.icd9_code, count(*) AS featurecount
FROM cohort c JOIN win a ON a.subject_id = c.subject_id
JOIN procedures_icd pr ON pr.hadm_id = a.hadm_id
WHERE EXISTS (SELECT 1 FROM sepsisdx d WHERE d.hadm_id = a.hadm_id)
GROUP BY pr.subject_id, pr.icd9_code"""

PROCEDURES_BY_ADMISSION_SQL = sq.cte("cohort", "win", "sepsisdx") + """
SELECT pr.subject_id, pr.icd9_code, a.hadm_id, count(*) AS featurecount
FROM cohort c JOIN win a ON a.subject_id = c.subject_id
JOIN sepsisdx d ON d.hadm_id = a.hadm_id
JOIN procedures_icd pr ON pr.hadm_id = a.hadm_id
GROUP BY pr.subject_id, pr.icd9_code, a.hadm_id"""

TOP_SEPSIS_PROCEDURES_SQL = sq.cte("proccounts") + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, icd9_code) AS INTEGER) AS rank,
       icd9_code, total, patients
FROM (SELECT icd9_code, CAST(sum(featurecount) AS BIGINT) AS total,
             count(DISTINCT subject_id) AS patients
      FROM proccounts WHERE icd9_code IS NOT NULL GROUP BY icd9_code)
ORDER BY total DESC, icd9_code LIMIT 20"""

COHORT_LABS_SQL = sq.cte("cohort", "win", "sepsisdx", "nlabs") + f"""
SELECT c.subject_id, a.hadm_id, l.row_id AS lab_row_id, l.itemid, l.featurevalue
FROM cohort c JOIN win a ON a.subject_id = c.subject_id
JOIN sepsisdx d ON d.hadm_id = a.hadm_id
JOIN nlabs l ON ({sq.stay_id('l.hadm_id')}) = a.hadm_id"""

COHORT_LABS_IN_WINDOW_SQL = sq.cte("cohort", "sepsisdx", "nlabs") + f"""
SELECT c.subject_id, a.hadm_id, l.row_id AS lab_row_id, l.itemid, l.featurevalue
FROM cohort c JOIN admissions a ON a.subject_id = c.subject_id AND c.index_date IS NOT NULL
     AND a.admittime >= c.index_date - INTERVAL 2000 DAY AND a.admittime <= c.index_date
JOIN sepsisdx d ON d.hadm_id = a.hadm_id
JOIN nlabs l ON ({sq.stay_id('l.hadm_id')}) = a.hadm_id"""

COHORT_PRESCRIPTIONS_SQL = sq.cte("cohort", "win", "sepsisdx", "nrx") + """
SELECT DISTINCT c.subject_id, r.drug, r.featurevalue
FROM cohort c JOIN win a ON a.subject_id = c.subject_id
JOIN sepsisdx d ON d.hadm_id = a.hadm_id
JOIN nrx r ON r.hadm_id = a.hadm_id
WHERE r.featurevalue IS NOT NULL AND r.drug IS NOT NULL"""
