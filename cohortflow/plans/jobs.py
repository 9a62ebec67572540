"""End-to-end jobs: raw tables to extracts, extracts to vectors, vectors to metrics.

The flow has two halves joined by files, so each half can run (and be
re-run) on its own:

1. ``export_clinical_extracts``: raw tables to four CSV extracts (patients,
   prescriptions, procedures, labs) plus a row-count profile.
2. ``build_feature_matrix``, ``save_examples``: the extracts to one labelled
   vector per cohort patient, saved as LIBSVM.

``run_mortality_models`` chains both, trains a logistic regression and a
regression forest on their own holdouts, stores the logistic model and
writes a ``(model, metric, value)`` table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.operators import evaluation as ev
from cohortflow.operators import features as fe
from cohortflow.operators import models as mo
from cohortflow.operators import profiling as pr
from cohortflow.plans import sql_common as sq
from cohortflow.plans.context import Clinical
from cohortflow.session import scratch_dir, stored
from cohortflow.sources import files
from cohortflow.sources.tables import SOURCE_TABLES

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The four extract files and their declared columns.
EXTRACTS = {
    "patients": ("PATIENTS_X.csv", _schema(
        ("subject_id", L), ("gender", S), ("gender_indicator", I), ("expire_flag", I),
        ("age_group_indicator", I))),
    "prescriptions": ("PRESCRIPTIONS_X.csv", _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("drug", S), ("featurevalue", D))),
    "procedures": ("PROCEDURES_X.csv", _schema(
        ("subject_id", L), ("icd9_code", S), ("featurecount", L))),
    "labs": ("LABEVENTS_X.csv", _schema(
        ("row_id", L), ("subject_id", L), ("itemid", L), ("featurevalue", D))),
}

COUNT_SCHEMA = _schema(("source", S), ("name", S), ("row_count", L))
METRIC_SCHEMA = _schema(("model", S), ("metric", S), ("value", D))


def extract_path(folder: str, extract: str) -> str:
    return os.path.join(folder, EXTRACTS[extract][0])


def _written_rows(spark: SparkSession, folder: str, extract: str) -> DataFrame:
    lines = files.has_text(EXTRACTS[extract][1])
    rows = spark.read.options(**files.CSV_FORMAT, multiLine=lines).csv(extract_path(folder, extract))
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("extract").alias("source"), F.lit(extract).alias("name"), "row_count")


def export_clinical_extracts(c: Clinical, folder: str) -> DataFrame:
    """Write the four extracts under ``folder`` and return their row counts.

    Each extract replaces an earlier one at the same path. The row counts of
    the written files, together with those of the source tables, are also
    written to ``folder/ROW_COUNTS.csv``. Returns ``extract, row_count``.
    """
    spark = c.spark
    frames = {
        "patients": c.patient_extract,
        "prescriptions": c.normalized_doses,
        "procedures": c.procedure_counts,
        "labs": c.lab_extract,
    }
    # The four writes are independent jobs; submitting them together lets
    # their small stages overlap instead of leaving executors idle between them.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        list(pool.map(lambda item: files.csv_sink(item[1], extract_path(folder, item[0])),
                      frames.items()))
    sources = pr.table_row_counts({n: c.tables.get(n) for n in SOURCE_TABLES})
    profile = sources.select(F.lit("table").alias("source"), F.col("table_name").alias("name"), "row_count")
    for name in frames:
        profile = profile.unionByName(_written_rows(spark, folder, name))
    counts_path = os.path.join(folder, "ROW_COUNTS.csv")
    files.csv_sink(profile.coalesce(1), counts_path)
    counts = files.csv_source(spark, counts_path, COUNT_SCHEMA)
    return counts.where("source = 'extract'").select(F.col("name").alias("extract"), "row_count")


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four extracts by header with declared types.

    An extract whose header lacks one of its declared columns is rejected.
    """
    def read(item):
        name, (file_name, schema) = item
        # Only text can hold line breaks; files without it may be split.
        return name, files.csv_source(spark, os.path.join(folder, file_name), schema,
                                      name=os.path.splitext(file_name)[0], multi_line=files.has_text(schema))

    # Each header check is a small job of its own; run the four together.
    with ThreadPoolExecutor(max_workers=len(EXTRACTS)) as pool:
        return dict(pool.map(read, EXTRACTS.items()))


def build_feature_matrix(extracts: dict[str, DataFrame]) -> DataFrame:
    """One stored sparse vector per patient of the four extracts: ``subject_id, features``."""
    tuples = fe.feature_tuples(extracts["labs"], extracts["prescriptions"],
                               extracts["procedures"], extracts["patients"])
    merged = stored(fe.merge_features(tuples))
    return fe.with_ml_vectors(fe.feature_vectors(merged, fe.feature_vocabulary(merged)))


def save_examples(vectors: DataFrame, patients: DataFrame, libsvm_path: str) -> DataFrame:
    """Standardize the vectors over all patients, label them and save them as LIBSVM.

    Returns the saved examples ``subject_id, label, features``.
    """
    examples = mo.labelled_examples(fe.standardized_values(vectors), patients)
    files.libsvm_sink(examples, libsvm_path)
    return examples


def run_mortality_models(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """The whole flow from raw tables to a written metrics table.

    Writes under ``output_dir``: ``extracts/`` (four CSV extracts and row
    counts), ``features_libsvm/`` (labelled vectors), ``logistic_model/``
    (the fitted pipeline) and ``metrics/`` (CSV with header). Returns the
    metrics rows ``model, metric, value``: logistic precision, recall,
    f_measure and area_under_roc, and the forest's mean_squared_error, each
    model evaluated on its own holdout.
    """
    c = Clinical(spark, data_dir)
    extracts_dir = os.path.join(output_dir, "extracts")
    export_clinical_extracts(c, extracts_dir)
    extracts = read_extracts(spark, extracts_dir)
    vectors = build_feature_matrix(extracts)
    save_examples(vectors, extracts["patients"], os.path.join(output_dir, "features_libsvm"))
    examples = mo.with_labels(vectors, extracts["patients"])

    split = mo.train_test_split(examples, 0.6, mo.SEED)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    fsplit = mo.train_test_split(examples, 0.7, mo.SEED)
    # The two fits are independent; running them side by side keeps the
    # executors busy while the other model waits on its driver-side steps.
    with ThreadPoolExecutor(max_workers=2) as pool:
        logistic_fit = pool.submit(mo.fit_logistic, train)
        forest_fit = pool.submit(mo.fit_forest_regressor, fsplit.where(F.col("split") == "train"))
        logistic, forest = logistic_fit.result(), forest_fit.result()
    mo.save_model(logistic, os.path.join(output_dir, "logistic_model"))
    scored = mo.score_probability(logistic, test)
    cls = ev.classification_metrics(scored)
    logistic_rows = ev.metrics_report("logistic", {
        "precision": cls.select("precision"),
        "recall": cls.select("recall"),
        "f_measure": cls.select("f_measure"),
        "area_under_roc": ev.area_under_roc_column(scored),
    })

    fscored = mo.score_regression(forest, fsplit.where(F.col("split") == "test"))
    forest_rows = ev.metrics_report("forest", {"mean_squared_error": ev.mean_squared_error(fscored)})

    metrics_path = os.path.join(output_dir, "metrics")
    files.csv_sink(logistic_rows.unionByName(forest_rows).coalesce(1), metrics_path)
    return files.csv_source(spark, metrics_path, METRIC_SCHEMA, name="metrics")


def clinical_extracts_export(spark: SparkSession, data_dir: str,
                             folder: str | None = None) -> DataFrame:
    """Raw tables to the four extracts; returns rows written per extract."""
    folder = folder or scratch_dir(spark, "extracts")
    return export_clinical_extracts(Clinical(spark, data_dir), folder)


def feature_matrix_build(spark: SparkSession, data_dir: str,
                         folder: str | None = None) -> DataFrame:
    """Extracts to labelled standardized vectors saved as LIBSVM."""
    folder = folder or scratch_dir(spark, "feature_matrix")
    extracts_dir = os.path.join(folder, "extracts")
    export_clinical_extracts(Clinical(spark, data_dir), extracts_dir)
    extracts = read_extracts(spark, extracts_dir)
    return save_examples(build_feature_matrix(extracts), extracts["patients"], os.path.join(folder, "features_libsvm"))


def mortality_model_run(spark: SparkSession, data_dir: str,
                        folder: str | None = None) -> DataFrame:
    """Raw tables to extracts, vectors, models and a written metrics table."""
    return run_mortality_models(spark, data_dir, folder or scratch_dir(spark, "mortality_run"))


# Reference SQL (DuckDB): the extract row counts and the labelled vectors.

CLINICAL_EXTRACTS_EXPORT_SQL = sq.cte("pextract", "nrx", "proccounts", "labx") + """
SELECT 'patients' AS extract, count(*) AS row_count FROM pextract
UNION ALL SELECT 'prescriptions', count(*) FROM nrx
UNION ALL SELECT 'procedures', count(*) FROM proccounts
UNION ALL SELECT 'labs', count(*) FROM labx"""

FEATURE_MATRIX_BUILD_SQL = sq.cte("labelled") + "SELECT * FROM labelled"
