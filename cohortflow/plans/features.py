"""Feature jobs: extracts, feature families, vocabulary, vectors and round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.operators import features as fe
from cohortflow.operators import models as mo
from cohortflow.plans import sql_common as sq
from cohortflow.plans.context import Clinical
from cohortflow.session import scratch_dir
from cohortflow.sources import files
from cohortflow.sources.tables import Tables

PATIENT_EXTRACT_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("gender_indicator", T.IntegerType()),
    T.StructField("expire_flag", T.IntegerType()),
    T.StructField("age_group_indicator", T.IntegerType()),
])


def patient_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the cohort's gender, indicators and mortality flag as CSV and return the rows read back."""
    return files.written_extract(Clinical(spark, data_dir).patient_extract, path or scratch_dir(spark, "PATIENTS_X"))


def prescription_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every drug order with its normalized dose as CSV and return the rows read back."""
    return files.written_extract(Clinical(spark, data_dir).normalized_doses, path or scratch_dir(spark, "PRESCRIPTIONS_X"))


def lab_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every lab result with its unit-normalized value as CSV and return the rows read back."""
    return files.written_extract(Clinical(spark, data_dir).lab_extract, path or scratch_dir(spark, "LABEVENTS_X"))


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of normalized lab values per patient and test."""
    return fe.lab_features(Clinical(spark, data_dir).lab_extract)


def prescription_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of normalized doses per patient and drug."""
    return fe.prescription_features(Clinical(spark, data_dir).normalized_doses)


def procedure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed procedure counts per patient and code."""
    return fe.procedure_features(Clinical(spark, data_dir).procedure_counts)


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and age-band features of each cohort patient."""
    return fe.demographic_features(Clinical(spark, data_dir).patient_extract)


def demographic_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics with the age value added onto the gender feature."""
    return fe.demographic_features(Clinical(spark, data_dir).patient_extract, legacy=True)


def constant_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per patient and feature over all lab, drug and procedure rows."""
    t = Tables(spark, data_dir)
    return fe.constant_event_counts(t.labevents, t.prescriptions, t.procedures_icd)


def merged_feature_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feature families summed into one (patient, feature, value) table."""
    return Clinical(spark, data_dir).merged_features


def feature_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with any feature."""
    return fe.feature_patients(Clinical(spark, data_dir).merged_features)


def feature_support_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, share of patients and total value per feature name."""
    return fe.feature_support(Clinical(spark, data_dir).merged_features)


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature names numbered in binary order."""
    return Clinical(spark, data_dir).vocabulary


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse feature vector per patient."""
    return Clinical(spark, data_dir).vectors


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense z-scored feature values per patient."""
    return fe.standardized_features(Clinical(spark, data_dir).vectors)


def labelled_vectors(c: Clinical) -> DataFrame:
    """Standardized vectors labelled with death or survival."""
    return mo.labelled_examples(fe.standardized_features(c.vectors), c.patient_extract)


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized vectors of cohort patients labelled 1.0 (died) or 0.0."""
    return labelled_vectors(Clinical(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, train: float = 0.6,
                     seed: int = mo.SEED) -> DataFrame:
    """Labelled examples split 60/40 by a hash of seed and patient, without building their vectors."""
    c = Clinical(spark, data_dir)
    return mo.train_test_split(mo.with_labels(fe.feature_patients(c.merged_features), c.patient_extract), train, seed)


def extract_csv_reload(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the patient extract as CSV and read it back by header with declared types.

    The result is also registered as the view ``PATIENTS_X``.
    """
    folder = folder or scratch_dir(spark, "extracts")
    path = f"{folder}/PATIENTS_X.csv"
    files.csv_sink(Clinical(spark, data_dir).patient_extract, path)
    return files.csv_source(spark, path, PATIENT_EXTRACT_SCHEMA)


def libsvm_export_reload(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save labelled vectors as LIBSVM text and read them back at vocabulary width."""
    c = Clinical(spark, data_dir)
    path = path or scratch_dir(spark, "libsvm")
    files.libsvm_sink(labelled_vectors(c), path)
    return files.libsvm_source(spark, path, c.vocabulary.count())


#: Characters of a feature name that are written as a backslash and a letter,
#: so that a tuple stays on one line. Backslashes come first.
ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def tuple_lines(merged: DataFrame) -> DataFrame:
    """``subject_id,feature,value`` text lines; names and values read back exactly."""
    feature = F.col("feature")
    for char, written in ESCAPES:
        feature = F.replace(feature, F.lit(char), F.lit(written))
    return merged.select(F.concat_ws(",", F.col("subject_id").cast("string"), feature,
                                     F.col("value").cast("string")).alias("value"))


def read_tuple_lines(spark: SparkSession, path: str) -> DataFrame:
    """Split lines at the first and the last comma back into tuples.

    Feature names may contain commas; subject ids and values cannot.
    """
    pattern = r"(?s)^([^,]*),(.*),([^,]*)$"
    lines = spark.read.option("lineSep", "\n").text(path)
    feature = F.regexp_extract("value", pattern, 2)
    for char, written in reversed(ESCAPES):
        feature = F.replace(feature, F.lit(written), F.lit(char))
    return lines.select(
        F.regexp_extract("value", pattern, 1).cast("bigint").alias("subject_id"),
        feature.alias("feature"),
        F.regexp_extract("value", pattern, 3).cast("double").alias("value"))


def feature_tuples_text_export(spark: SparkSession, data_dir: str, path: str | None = None,
                               num_files: int | None = None) -> DataFrame:
    """Write merged tuples as text lines, one file per task unless told otherwise, and read them back."""
    path = path or scratch_dir(spark, "feature_tuples")
    files.text_sink(tuple_lines(Clinical(spark, data_dir).merged_features), path, num_files)
    return read_tuple_lines(spark, path)


# Reference SQL (DuckDB) stating each job's result.

PATIENT_EXTRACT_SQL = sq.cte("pextract") + "SELECT * FROM pextract"

PRESCRIPTION_EXTRACT_SQL = sq.cte("nrx") + "SELECT * FROM nrx"

LAB_EXTRACT_SQL = sq.cte("labx") + "SELECT * FROM labx"

LAB_FEATURES_SQL = sq.cte("labx") + """
SELECT subject_id, itemid, sum(featurevalue) AS value FROM labx
WHERE subject_id IS NOT NULL AND itemid IS NOT NULL GROUP BY subject_id, itemid"""

PRESCRIPTION_FEATURES_SQL = sq.cte("nrx") + """
SELECT subject_id, drug, sum(featurevalue) AS value FROM nrx
WHERE drug IS NOT NULL GROUP BY subject_id, drug"""

PROCEDURE_FEATURES_SQL = sq.cte("proccounts") + """
SELECT subject_id, icd9_code, CAST(sum(featurecount) AS DOUBLE) AS value FROM proccounts
WHERE icd9_code IS NOT NULL GROUP BY subject_id, icd9_code"""

DEMOGRAPHIC_FEATURES_SQL = sq.cte("demo") + """
SELECT subject_id, feature, sum(value) AS value FROM demo GROUP BY subject_id, feature"""

DEMOGRAPHIC_FEATURES_LEGACY_SQL = sq.cte("pextract") + """
SELECT subject_id, 'demo:' || trim(gender) AS feature,
       sum(CAST(gender_indicator + age_group_indicator AS DOUBLE)) AS value
FROM pextract WHERE gender_indicator IS NOT NULL GROUP BY 1, 2"""

CONSTANT_EVENT_COUNTS_SQL = """
SELECT subject_id, feature, CAST(count(*) AS DOUBLE) AS value FROM (
    SELECT subject_id, 'lab:' || CAST(itemid AS VARCHAR) AS feature FROM labevents
    WHERE itemid IS NOT NULL
    UNION ALL
    SELECT subject_id, 'rx:' || drug FROM prescriptions WHERE drug IS NOT NULL
    UNION ALL
    SELECT subject_id, 'proc:' || icd9_code FROM procedures_icd WHERE icd9_code IS NOT NULL) t
WHERE subject_id IS NOT NULL GROUP BY subject_id, feature"""

MERGED_FEATURE_TUPLES_SQL = sq.cte("merged") + "SELECT * FROM merged"

FEATURE_PATIENTS_SQL = sq.cte("fpatients") + "SELECT * FROM fpatients"

FEATURE_VOCABULARY_SQL = sq.cte("vocab") + "SELECT * FROM vocab"

FEATURE_SUPPORT_PROFILE_SQL = sq.cte("merged") + """
SELECT feature, count(*) AS patients,
       count(*) / (SELECT count(DISTINCT subject_id) FROM merged) AS share,
       sum(value) AS total
FROM merged GROUP BY feature"""

FEATURE_VECTORS_SQL = sq.cte("merged", "vocab") + """
SELECT m.subject_id, (SELECT CAST(count(*) AS INTEGER) FROM vocab) AS size,
       list(v.feature_id ORDER BY v.feature_id) AS indices,
       list(m.value ORDER BY v.feature_id) AS values
FROM merged m JOIN vocab v ON v.feature = m.feature GROUP BY m.subject_id"""

STANDARDIZED_FEATURES_SQL = sq.cte("stdz") + "SELECT subject_id, values FROM stdz"

LABELLED_EXAMPLES_SQL = sq.cte("labelled") + "SELECT * FROM labelled"

TRAIN_TEST_SPLIT_SQL = sq.cte("labelled") + """
SELECT subject_id, label,
       CASE WHEN CAST('0x' || substr(md5('11:' || CAST(subject_id AS VARCHAR)), 1, 8) AS BIGINT)
                 / 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END AS split
FROM labelled"""

EXTRACT_CSV_RELOAD_SQL = PATIENT_EXTRACT_SQL

LIBSVM_EXPORT_RELOAD_SQL = sq.cte("labelled") + "SELECT label, features FROM labelled"

FEATURE_TUPLES_TEXT_EXPORT_SQL = MERGED_FEATURE_TUPLES_SQL
