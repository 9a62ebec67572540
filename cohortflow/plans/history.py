"""Jobs on reference checks, patient selection and models without look-ahead."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import cohort as co
from cohortflow.operators import evaluation as ev
from cohortflow.operators import features as fe
from cohortflow.operators import first_hours as fh
from cohortflow.operators import history as hi
from cohortflow.operators import measurements as me
from cohortflow.operators import models as mo
from cohortflow.operators import stays as st
from cohortflow.operators.references import faulty_references
from cohortflow.plans import sql_common as sq
from cohortflow.plans.context import Clinical
from cohortflow.session import scratch_dir, stored
from cohortflow.sources import files
from cohortflow.sources.tables import Tables

#: Tables whose rows refer to a patient and a stay.
REFERRING_TABLES = ("admissions", "chartevents", "diagnoses_icd", "procedures_icd", "labevents", "prescriptions")


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and deaths left after each selection step, from all patients to windowed sepsis stays."""
    c = Clinical(spark, data_dir)
    return co.cohort_attrition(c.indexed, c.tables.admissions, c.windowed, c.tables.diagnoses_icd)


def raw_record_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Set rows with a wrong patient or stay reference aside, one folder per table, and list them.

    The folders hold the rows with all their columns and the ``problem``.
    """
    t = Tables(spark, data_dir)
    folder = folder or scratch_dir(spark, "quarantine")

    def quarantined(name: str) -> DataFrame:
        # A lab result without a stay is an outpatient's, and no fault.
        faulty = faulty_references(t.get(name), t.patients, t.admissions, needs_stay=name != "labevents")
        kept = files.snapshot_table(faulty, os.path.join(folder, name))
        return kept.select(F.lit(name).alias("table_name"), "row_id", "problem")

    with ThreadPoolExecutor(max_workers=len(REFERRING_TABLES)) as pool:
        return reduce(DataFrame.unionByName, pool.map(quarantined, REFERRING_TABLES))


def windowed_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab and drug features from windowed stays and from before the index date only."""
    c = Clinical(spark, data_dir)
    return hi.windowed_event_features(c.cohort, c.windowed, me.normalize_labs(c.tables.labevents, ("charttime",)),
                                      me.normalize_doses(c.tables.prescriptions, extra=("startdate",)))


def chart_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean and last value of each patient's bedside measurements before the index date."""
    c = Clinical(spark, data_dir)
    return hi.chart_event_features(c.cohort, c.windowed, c.tables.chartevents)


def sepsis_feature_matrix(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One labelled sparse vector per sepsis patient, built without look-ahead.

    Also writes the vocabulary (``vocabulary/``, CSV) and the vectors as
    LIBSVM text (``vectors_libsvm/``) under ``folder``.
    """
    c, t = Clinical(spark, data_dir), Tables(spark, data_dir)
    folder = folder or scratch_dir(spark, "sepsis_features")
    # The cohort and its stays feed every part below, so they are built once.
    cohort, windowed = stored(c.cohort), stored(c.windowed.select("subject_id", "hadm_id"))
    examples = stored(hi.sepsis_examples(cohort, windowed, t.diagnoses_icd))
    counts = st.cohort_procedure_counts(cohort, windowed, t.diagnoses_icd, t.procedures_icd)
    tuples = hi.sepsis_feature_tuples(cohort, windowed, t.diagnoses_icd, me.normalize_labs(t.labevents, ("charttime",)),
                                      me.normalize_doses(t.prescriptions, extra=("startdate",)), counts)
    merged = stored(tuples.join(examples, "subject_id", "left_semi"))
    vocabulary = fe.feature_vocabulary(merged)
    files.csv_sink(vocabulary, os.path.join(folder, "vocabulary"))
    rows = files.snapshot_table(
        examples.join(fe.feature_vectors(merged, vocabulary), "subject_id").select(
            "row_id", "subject_id", "label", "size", "indices", "values"), os.path.join(folder, "vectors"))
    files.libsvm_sink(fe.with_ml_vectors(rows), os.path.join(folder, "vectors_libsvm"))
    return rows


def _scored_run(examples: DataFrame, folder: str, name: str) -> DataFrame:
    """Fit on the training rows of split ``examples``, score all, and store model, scores and held-out metrics."""
    train = examples.where("split = 'train'")
    model = mo.fit_penalized_logistic(train)
    if model is not None:
        mo.save_model(model, os.path.join(folder, "model"))
    scored = files.snapshot_table(mo.score_or_constant(model, train, examples, keep=tuple(c for c in examples.columns if c != "features")),
                                  os.path.join(folder, "scores"))
    held_out = scored.where("split = 'test'")
    overall = ev.classification_metrics(held_out)
    files.csv_sink(ev.metrics_report(name, {
        "precision": overall.select("precision"), "recall": overall.select("recall"), "f_measure": overall.select("f_measure"),
        "area_under_roc": ev.area_under_roc_column(held_out)}).coalesce(1), os.path.join(folder, "metrics"))
    return scored


def sepsis_mortality_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw tables to a mortality model for sepsis patients, and a score for each of them.

    Writes under ``folder``: the feature matrix with its vocabulary, the
    fitted model (``model/``, absent where the training rows do not hold both
    outcomes) and the held-out metrics (``metrics/``, CSV).
    """
    folder = folder or scratch_dir(spark, "sepsis_run")
    vectors = fe.with_ml_vectors(sepsis_feature_matrix(spark, data_dir, folder))
    examples = mo.train_test_split(vectors).select("row_id", "subject_id", "label", "split", "features")
    return _scored_run(examples, folder, "sepsis_logistic")


def first_hours_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and latest value of every bedside item and lab test in the first 48 hours of a stay."""
    c = Clinical(spark, data_dir)
    stays = fh.long_stays(c.tables.admissions, c.cohort)
    return fh.first_measurements(stays, c.tables.chartevents, c.tables.labevents)


def hospital_death_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw tables to a model of death in hospital from a stay's first 48 hours, and a score for each stay.

    Writes under ``folder``: the features' names, numbers and scales
    (``vocabulary/``, CSV), the labelled vectors (``vectors/``), the fitted
    model (``model/``, absent where the training stays do not hold both
    outcomes) and the held-out metrics (``metrics/``, CSV). The patients of
    the training stays alone decide on features and scales.
    """
    c, t = Clinical(spark, data_dir), Tables(spark, data_dir)
    folder = folder or scratch_dir(spark, "hospital_death_run")
    cohort = stored(c.cohort)
    stays = stored(mo.train_test_split(fh.long_stays(t.admissions, cohort)))
    tuples = stored(fh.stay_tuples(stays, cohort, fh.first_measurements(stays, t.chartevents, t.labevents)))
    scales = stored(fh.feature_scales(tuples.join(stays.where("split = 'train'"), "row_id", "left_semi")))
    vocabulary = fe.feature_vocabulary(scales)
    files.csv_sink(vocabulary.join(scales, "feature"), os.path.join(folder, "vocabulary"))
    vectors = fe.feature_vectors(fh.scaled_tuples(tuples, scales), vocabulary, key="row_id")
    none = F.array()
    rows = files.snapshot_table(
        stays.join(vectors, "row_id", "left").select(
            "row_id", "subject_id", "hadm_id", "label", "split", F.lit(vocabulary.count()).cast("int").alias("size"),
            F.coalesce("indices", none.cast("array<int>")).alias("indices"),
            F.coalesce("values", none.cast("array<double>")).alias("values")), os.path.join(folder, "vectors"))
    return _scored_run(fe.with_ml_vectors(rows), folder, "hospital_death_logistic")


# Reference SQL (DuckDB): plain joins over the raw tables.

COHORT_ATTRITION_SQL = sq.cte("banded", "win", "sepsisdx") + """,
tested AS (
    SELECT expire_flag, age_group IS NOT NULL AS t2, age_group IS DISTINCT FROM 'neonate' AS t3,
           coalesce(expire_flag IN (0, 1), false) AS t4, index_date IS NOT NULL AS t5,
           EXISTS (SELECT 1 FROM win w WHERE w.subject_id = b.subject_id) AS t6,
           EXISTS (SELECT 1 FROM win w JOIN sepsisdx d ON d.hadm_id = w.hadm_id WHERE w.subject_id = b.subject_id) AS t7
    FROM banded b),
steps AS (
    SELECT 1 AS step, 'all' AS criterion, count(*) AS patients, count(*) FILTER (expire_flag = 1) AS deaths FROM tested
    UNION ALL SELECT 2, 'admitted', count(*), count(*) FILTER (expire_flag = 1) FROM tested WHERE t2
    UNION ALL SELECT 3, 'not_newborn', count(*), count(*) FILTER (expire_flag = 1) FROM tested WHERE t2 AND t3
    UNION ALL SELECT 4, 'outcome_known', count(*), count(*) FILTER (expire_flag = 1) FROM tested WHERE t2 AND t3 AND t4
    UNION ALL SELECT 5, 'index_date_known', count(*), count(*) FILTER (expire_flag = 1) FROM tested
        WHERE t2 AND t3 AND t4 AND t5
    UNION ALL SELECT 6, 'windowed_stay', count(*), count(*) FILTER (expire_flag = 1) FROM tested
        WHERE t2 AND t3 AND t4 AND t5 AND t6
    UNION ALL SELECT 7, 'sepsis_stay', count(*), count(*) FILTER (expire_flag = 1) FROM tested
        WHERE t2 AND t3 AND t4 AND t5 AND t6 AND t7)
SELECT *, coalesce(lag(patients) OVER (ORDER BY step) - patients, 0) AS removed FROM steps"""


def _faults_sql(table: str) -> str:
    stay = f"({sq.int_text('e.hadm_id')})" if table == "labevents" else "e.hadm_id"
    missing = "NULL" if table == "labevents" else "'missing_stay'"
    return f"""
SELECT '{table}' AS table_name, row_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = e.subject_id) THEN 'unknown_patient'
    WHEN e.hadm_id IS NULL THEN {missing}
    WHEN NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = {stay}) THEN 'unknown_stay'
    WHEN NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = {stay} AND a.subject_id = e.subject_id)
        THEN 'wrong_patient' END AS problem
FROM {table} e"""


RAW_RECORD_QUARANTINE_SQL = "SELECT * FROM (" + " UNION ALL ".join(map(_faults_sql, REFERRING_TABLES)) + ") WHERE problem IS NOT NULL"

# An event belongs to a patient when any cohort row and windowed stay say so.
_OWN_EVENT = """SELECT 1 FROM cohort c JOIN win a ON a.subject_id = c.subject_id
    WHERE c.subject_id = s.subject_id AND a.hadm_id = {stay} AND {time} < c.index_date"""

WINDOWED_EVENT_FEATURES_SQL = sq.cte("cohort", "win", "timedlabs", "timedrx") + f""",
s AS (SELECT DISTINCT c.subject_id, a.hadm_id FROM cohort c JOIN win a ON a.subject_id = c.subject_id)
SELECT subject_id, feature, sum(featurevalue) AS value FROM (
    SELECT s.subject_id, 'lab:' || CAST(l.itemid AS VARCHAR) AS feature, l.featurevalue
    FROM timedlabs l JOIN s ON s.hadm_id = ({sq.stay_id('l.hadm_id')})
    WHERE EXISTS ({_OWN_EVENT.format(stay='s.hadm_id', time='l.charttime')})
    UNION ALL
    SELECT s.subject_id, 'rx:' || r.drug, r.featurevalue FROM timedrx r JOIN s ON s.hadm_id = r.hadm_id
    WHERE EXISTS ({_OWN_EVENT.format(stay='s.hadm_id', time='r.startdate')}))
WHERE feature IS NOT NULL AND featurevalue IS NOT NULL GROUP BY subject_id, feature"""

CHART_EVENT_FEATURES_SQL = sq.cte("cohort", "win") + """,
seen AS (
    SELECT DISTINCT c.subject_id, e.itemid, e.charttime, e.valuenum
    FROM cohort c JOIN win a ON a.subject_id = c.subject_id
    JOIN chartevents e ON e.hadm_id = a.hadm_id AND e.charttime < c.index_date
    WHERE e.itemid IS NOT NULL AND isfinite(e.valuenum))
SELECT subject_id, itemid, count(*) AS observations, min(valuenum) AS min_value, max(valuenum) AS max_value,
       avg(valuenum) AS mean_value, last(valuenum ORDER BY charttime, valuenum) AS last_value
FROM seen GROUP BY subject_id, itemid"""

SEPSIS_FEATURE_MATRIX_SQL = sq.cte("demo", "proccounts", "timedlabs", "timedrx") + f""",
wanted AS (
    SELECT row_id, subject_id, CAST(expire_flag AS DOUBLE) AS label FROM cohort c
    WHERE expire_flag IN (0, 1) AND index_date IS NOT NULL AND EXISTS (
        SELECT 1 FROM win a JOIN sepsisdx d ON d.hadm_id = a.hadm_id WHERE a.subject_id = c.subject_id)),
tuples AS (
    SELECT c.subject_id, 'lab:' || CAST(l.itemid AS VARCHAR) AS feature, l.featurevalue AS value
    FROM cohort c JOIN win a ON a.subject_id = c.subject_id JOIN sepsisdx d ON d.hadm_id = a.hadm_id
    JOIN timedlabs l ON ({sq.stay_id('l.hadm_id')}) = a.hadm_id AND l.charttime < c.index_date
    WHERE l.featurevalue IS NOT NULL
    UNION ALL
    SELECT subject_id, 'rx:' || drug, featurevalue FROM (
        SELECT DISTINCT c.subject_id, r.drug, r.featurevalue
        FROM cohort c JOIN win a ON a.subject_id = c.subject_id JOIN sepsisdx d ON d.hadm_id = a.hadm_id
        JOIN timedrx r ON r.hadm_id = a.hadm_id AND r.startdate < c.index_date)
    UNION ALL SELECT subject_id, 'proc:' || icd9_code, CAST(featurecount AS DOUBLE) FROM proccounts
    UNION ALL SELECT subject_id, feature, value FROM demo),
summed AS (
    SELECT subject_id, feature, sum(value) AS value FROM tuples
    WHERE feature IS NOT NULL AND subject_id IN (SELECT subject_id FROM wanted) GROUP BY subject_id, feature),
numbered AS (
    SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS feature_id
    FROM (SELECT DISTINCT feature FROM summed))
SELECT w.row_id, w.subject_id, w.label, (SELECT CAST(count(*) AS INTEGER) FROM numbered) AS size, v.indices, v.values
FROM wanted w JOIN (
    SELECT subject_id, list(feature_id ORDER BY feature_id) AS indices, list(value ORDER BY feature_id) AS values
    FROM summed JOIN numbered USING (feature) GROUP BY subject_id) v ON v.subject_id = w.subject_id"""

FIRST_HOURS_MEASUREMENTS_SQL = sq.cte("cohort") + f""",
events AS (
    SELECT 'chart' AS source, hadm_id, itemid, charttime, valuenum FROM chartevents
    UNION ALL SELECT 'lab', ({sq.stay_id('hadm_id')}), itemid, charttime, valuenum FROM labevents)
SELECT a.row_id, source, itemid, min(valuenum) AS lowest, max(valuenum) AS highest,
       last(valuenum ORDER BY charttime, valuenum) AS latest
FROM admissions a JOIN events e ON e.hadm_id = a.hadm_id
    AND e.charttime >= a.admittime AND e.charttime < a.admittime + INTERVAL 48 HOUR
WHERE a.hospital_expire_flag IN (0, 1) AND a.dischtime >= a.admittime + INTERVAL 48 HOUR
  AND a.subject_id IN (SELECT subject_id FROM cohort) AND itemid IS NOT NULL AND isfinite(valuenum)
GROUP BY a.row_id, source, itemid"""
