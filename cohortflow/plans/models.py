"""Model jobs: train on the split, score held-out patients, evaluate a fixed rule.

Training reads a stored copy of the labelled examples, so the iterative
solvers scan a fixed table instead of recomputing the feature plan, and a
lost executor only costs re-reading that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.operators import evaluation as ev
from cohortflow.operators import features as fe
from cohortflow.operators import models as mo
from cohortflow.plans import sql_common as sq
from cohortflow.plans.context import Clinical
from cohortflow.session import scratch_dir
from cohortflow.sources import files

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def stored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sparse vectors written once and read back for training.

    They are not standardized; the estimators that need it scale by their
    training rows.
    """
    c = Clinical(spark, data_dir)
    return fe.with_ml_vectors(mo.with_labels(c.vectors, c.patient_extract))


def _split(examples: DataFrame, train: float, seed: int) -> tuple[DataFrame, DataFrame]:
    split = mo.train_test_split(examples, train, seed)
    return (split.where(F.col("split") == "train").drop("split"),
            split.where(F.col("split") == "test").drop("split"))


def logistic_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression for death, scored on the held-out 40%."""
    train, test = _split(stored_examples(spark, data_dir), 0.6, mo.SEED)
    return mo.score_probability(mo.fit_logistic(train), test)


def regularized_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with a validated elastic-net penalty, scored on the held-out 40%."""
    train, test = _split(stored_examples(spark, data_dir), 0.6, mo.SEED)
    return mo.score_or_constant(mo.fit_penalized_logistic(train), train, test)


def forest_regressor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression forest on the 0/1 label, scored on its own 30% holdout."""
    train, test = _split(stored_examples(spark, data_dir), 0.7, mo.SEED)
    return mo.score_regression(mo.fit_forest_regressor(train), test)


def forest_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification forest for death, scored on the held-out 40%."""
    train, test = _split(stored_examples(spark, data_dir), 0.6, mo.SEED)
    return mo.score_classifier(mo.fit_forest_classifier(train), test)


def linear_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM for death, scored on the held-out 40% by its margin."""
    train, test = _split(stored_examples(spark, data_dir), 0.6, mo.SEED)
    return mo.score_margin(mo.fit_linear_svm(train), test)


def model_store_rescore(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the fitted logistic model, reload it and score the holdout with the copy."""
    train, test = _split(stored_examples(spark, data_dir), 0.6, mo.SEED)
    path = path or scratch_dir(spark, "logistic_model")
    mo.save_model(mo.fit_logistic(train), path)
    return mo.score_probability(mo.load_pipeline(path), test)


def _rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rule_examples(Clinical(spark, data_dir).patient_extract)


def rule_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy-equal precision, recall and F-measure of the fixed age rule."""
    return ev.classification_metrics(_rule_scores(spark, data_dir))


def rule_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the fixed age score."""
    return ev.roc_curve(_rule_scores(spark, data_dir))


def rule_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the age score and of its hard prediction."""
    return ev.area_under_roc(_rule_scores(spark, data_dir))


def rule_mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the fixed age rule's prediction."""
    return ev.mean_squared_error(_rule_scores(spark, data_dir))


def rule_metrics(scored: DataFrame) -> DataFrame:
    """The five report rows of a scored rule or model."""
    cls = ev.classification_metrics(scored)
    return ev.metrics_report("age_rule", {
        "precision": cls.select("precision"),
        "recall": cls.select("recall"),
        "f_measure": cls.select("f_measure"),
        "area_under_roc": ev.area_under_roc_column(scored),
        "mean_squared_error": ev.mean_squared_error(scored),
    })


def rule_metrics_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Gather the rule's metrics, write them as CSV and return the written rows."""
    path = path or scratch_dir(spark, "rule_metrics")
    files.csv_sink(rule_metrics(_rule_scores(spark, data_dir)), path)
    return files.csv_source(spark, path, REPORT_SCHEMA)



# Reference SQL (DuckDB) for the fixed-rule evaluation jobs.

_RULE_CURVE = sq.cte("rule") + """,
g AS (SELECT score AS threshold,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
      FROM rule GROUP BY score),
t AS (SELECT sum(pos) AS P, sum(neg) AS N, count(*) AS k FROM g),
c AS (SELECT threshold,
             CAST(row_number() OVER (ORDER BY threshold DESC) AS INTEGER) AS point,
             sum(pos) OVER (ORDER BY threshold DESC) AS cp,
             sum(neg) OVER (ORDER BY threshold DESC) AS cn
      FROM g),
curve AS (
    SELECT point, threshold, cn / N AS fpr, cp / P AS tpr FROM c, t WHERE P > 0 AND N > 0
    UNION ALL SELECT 0, NULL, 0.0, 0.0 FROM t WHERE P > 0 AND N > 0
    UNION ALL SELECT CAST(k + 1 AS INTEGER), NULL, 1.0, 1.0 FROM t WHERE P > 0 AND N > 0)
"""

RULE_CLASSIFICATION_METRICS_SQL = sq.cte("rule") + """
SELECT count(*) AS examples,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS precision,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS recall,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS f_measure,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM rule"""

RULE_ROC_CURVE_SQL = _RULE_CURVE + "SELECT * FROM curve"

_AUC = """(
    SELECT CASE WHEN count(*) > 0 THEN sum((fpr - pf) * (tpr + pt) / 2) END
    FROM (SELECT fpr, tpr, lag(fpr) OVER (ORDER BY point) AS pf,
                 lag(tpr) OVER (ORDER BY point) AS pt FROM {curve}) WHERE pf IS NOT NULL)"""

RULE_AREA_UNDER_ROC_SQL = _RULE_CURVE + """,
hg AS (SELECT prediction AS threshold,
              sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
              sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
       FROM rule GROUP BY prediction),
ht AS (SELECT sum(pos) AS P, sum(neg) AS N, count(*) AS k FROM hg),
hc AS (SELECT threshold, CAST(row_number() OVER (ORDER BY threshold DESC) AS INTEGER) AS point,
              sum(pos) OVER (ORDER BY threshold DESC) AS cp,
              sum(neg) OVER (ORDER BY threshold DESC) AS cn FROM hg),
hcurve AS (
    SELECT point, cn / N AS fpr, cp / P AS tpr FROM hc, ht WHERE P > 0 AND N > 0
    UNION ALL SELECT 0, 0.0, 0.0 FROM ht WHERE P > 0 AND N > 0
    UNION ALL SELECT CAST(k + 1 AS INTEGER), 1.0, 1.0 FROM ht WHERE P > 0 AND N > 0)
SELECT """ + _AUC.format(curve="curve") + " AS auc, " + _AUC.format(curve="hcurve") + " AS auc_hard"

RULE_MEAN_SQUARED_ERROR_SQL = sq.cte("rule") + """
SELECT avg((label - prediction) * (label - prediction)) AS mse FROM rule"""

RULE_METRICS_REPORT_SQL = f"""
WITH m AS ({RULE_CLASSIFICATION_METRICS_SQL}),
a AS ({RULE_AREA_UNDER_ROC_SQL}),
e AS ({RULE_MEAN_SQUARED_ERROR_SQL})
SELECT 'age_rule' AS model, 'precision' AS metric, precision AS value FROM m
UNION ALL SELECT 'age_rule', 'recall', recall FROM m
UNION ALL SELECT 'age_rule', 'f_measure', f_measure FROM m
UNION ALL SELECT 'age_rule', 'area_under_roc', auc FROM a
UNION ALL SELECT 'age_rule', 'mean_squared_error', mse FROM e"""
