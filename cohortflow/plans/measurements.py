"""Measurement jobs: dose and lab cleaning, unit maxima, corrections, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import measurements as me
from cohortflow.operators import profiling as pr
from cohortflow.plans import sql_common as sq
from cohortflow.sources.tables import Tables


def dose_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text dispensed amounts read as numbers."""
    rx = Tables(spark, data_dir).prescriptions
    return me.dose_values(rx).select("row_id", "subject_id", "form_val_disp", "dose")


def dose_values_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truncating compatibility reading of dispensed amounts."""
    rx = Tables(spark, data_dir).prescriptions
    return me.dose_values(rx, legacy=True).select("row_id", "form_val_disp", "dose")


def dose_unit_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest dispensed amount per unit."""
    return me.dose_unit_max(Tables(spark, data_dir).prescriptions)


def dose_unit_max_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-unit maximum taken in text order."""
    return me.dose_unit_max(Tables(spark, data_dir).prescriptions, legacy=True)


def normalized_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses scaled by their unit's maximum."""
    return me.normalize_doses(Tables(spark, data_dir).prescriptions)


def normalized_doses_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose normalization with truncated amounts and text-order maxima."""
    return me.normalize_doses(Tables(spark, data_dir).prescriptions, legacy=True)


def lab_unit_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest lab value per unit."""
    return me.lab_unit_max(Tables(spark, data_dir).labevents)


def normalized_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab values scaled by their unit's maximum."""
    return me.normalize_labs(Tables(spark, data_dir).labevents)


def apply_dose_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized doses overridden by the latest manual correction."""
    t = Tables(spark, data_dir)
    doses = me.normalize_doses(t.prescriptions, keep_missing=True)
    return me.apply_dose_corrections(doses, t.dose_corrections)


def lab_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of lab values per test."""
    return pr.value_quantiles(Tables(spark, data_dir).labevents)


def distinct_patients_per_lab_item_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct patients per lab test."""
    return pr.distinct_patients_per_item(Tables(spark, data_dir).labevents)


# Reference SQL (DuckDB) stating each job's result.

DOSE_VALUES_SQL = f"""
SELECT row_id, subject_id, form_val_disp, {sq.plain_number('form_val_disp')} AS dose
FROM prescriptions"""

DOSE_VALUES_LEGACY_SQL = f"""
SELECT row_id, form_val_disp, {sq.legacy_number('form_val_disp')} AS dose FROM prescriptions"""

DOSE_UNIT_MAX_SQL = sq.cte("rxmax") + "SELECT unit, max_dose FROM rxmax"

DOSE_UNIT_MAX_LEGACY_SQL = f"""
SELECT lower(rtrim(form_unit_disp)) AS unit,
       CAST({sq.strip('max(form_val_disp)')} AS DOUBLE) AS max_dose
FROM prescriptions WHERE {sq.PLAIN_NUMBER.format('form_val_disp')}
GROUP BY 1"""

NORMALIZED_DOSES_SQL = sq.cte("nrx") + "SELECT * FROM nrx"

NORMALIZED_DOSES_LEGACY_SQL = f"""
WITH legacy AS (
    SELECT *, {sq.legacy_number('form_val_disp')} AS dose,
           lower(rtrim(form_unit_disp)) AS unit FROM prescriptions),
maxima AS ({DOSE_UNIT_MAX_LEGACY_SQL})
SELECT r.row_id, r.subject_id, r.hadm_id, r.drug,
       CASE WHEN r.unit IS NOT NULL AND m.max_dose > 0 THEN round(r.dose / m.max_dose, 6)
            ELSE r.dose END AS featurevalue
FROM legacy r LEFT JOIN maxima m ON m.unit = r.unit WHERE r.dose IS NOT NULL"""

LAB_UNIT_MAX_SQL = sq.cte("labmax") + "SELECT unit, max_value FROM labmax"

NORMALIZED_LABS_SQL = sq.cte("nlabs") + "SELECT * FROM nlabs"

APPLY_DOSE_CORRECTIONS_SQL = sq.cte("rxmax") + """,
base AS (
    SELECT r.row_id, r.subject_id, r.hadm_id, r.drug,
           CASE WHEN r.dose IS NULL THEN NULL
                WHEN r.unit IS NOT NULL AND m.max_dose > 0 THEN r.dose / m.max_dose
                ELSE r.dose END AS fv
    FROM rxdose r LEFT JOIN rxmax m ON m.unit = r.unit),
fix AS (
    SELECT row_id, featurevalue FROM (
        SELECT row_id, featurevalue, row_number() OVER (
                   PARTITION BY row_id ORDER BY noted_at DESC, featurevalue DESC) AS rn
        FROM dose_corrections WHERE featurevalue IS NOT NULL) WHERE rn = 1)
SELECT b.row_id, b.subject_id, b.hadm_id, b.drug, coalesce(f.featurevalue, b.fv) AS featurevalue,
       f.row_id IS NOT NULL AS corrected
FROM base b LEFT JOIN fix f ON f.row_id = b.row_id
WHERE coalesce(f.featurevalue, b.fv) IS NOT NULL"""
