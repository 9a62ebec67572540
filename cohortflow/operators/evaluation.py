"""Evaluation of scored examples: accuracy-style metrics, ROC, AUC and error.

``scored`` DataFrames carry ``label`` (0.0/1.0), a ``prediction`` and, for
ranking metrics, a ``score``. All metrics are aggregates over the scored
rows. The ROC curve needs running sums in score order; those come from
``running_sums``, which range-partitions the distinct scores, so the number
of distinct scores can grow with the data without landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.ordering import running_sums


def rule_examples(patients: DataFrame) -> DataFrame:
    """Stand-in scores from a fixed age rule, for checking the metric code.

    One example per patient extract row with flag 0 or 1: label is the flag,
    score the age indicator over 6 and prediction 1 when the indicator is 5
    or more.
    """
    return (patients.where(F.col("expire_flag").isin(0, 1))
                    .select(F.col("expire_flag").cast("double").alias("label"),
                            (F.col("age_group_indicator") / F.lit(6.0)).alias("score"),
                            F.when(F.col("age_group_indicator") >= 5, 1.0).otherwise(0.0)
                             .alias("prediction")))


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Micro-averaged precision, recall and F-measure, which all equal accuracy.

    One row: ``examples, precision, recall, f_measure, accuracy``; the
    rates are NULL when there are no examples.
    """
    acc = F.try_divide(F.sum(F.when(F.col("prediction") == F.col("label"), 1).otherwise(0))
                       .cast("double"), F.count(F.lit(1)).cast("double"))
    agg = scored.agg(F.count(F.lit(1)).alias("examples"), acc.alias("accuracy"))
    return agg.select("examples", F.col("accuracy").alias("precision"),
                      F.col("accuracy").alias("recall"), F.col("accuracy").alias("f_measure"),
                      "accuracy")


def _score_groups(scored: DataFrame, score_col: str) -> DataFrame:
    return (scored.where(F.col(score_col).isNotNull())
                  .groupBy(F.col(score_col).cast("double").alias("threshold"))
                  .agg(F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("long").alias("pos"),
                       F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)).cast("long").alias("neg")))


def roc_curve(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """ROC points ``point, threshold, fpr, tpr`` in descending score order.

    Point 0 is (0, 0) and the last point (1, 1), both without threshold;
    between them one point per distinct score s with the rates of examples
    scoring at least s. No rows when either class is absent. Class totals
    enter as scalar subqueries, computed once and shipped as values.
    """
    groups = _score_groups(scored, score_col)
    totals = groups.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                        F.count(F.lit(1)).alias("k"))
    P = totals.select("P").scalar()
    N = totals.select("N").scalar()
    cum = running_sums(groups.withColumn("one", F.lit(1)), "threshold",
                       ["pos", "neg", "one"], descending=True)
    inner = cum.where((P > 0) & (N > 0)).select(
        F.col("cum_one").cast("int").alias("point"), "threshold",
        (F.col("cum_neg") / N).alias("fpr"), (F.col("cum_pos") / P).alias("tpr"))
    no_threshold = F.lit(None).cast("double").alias("threshold")
    ends = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        F.explode(F.array(
            F.struct(F.lit(0).alias("point"), no_threshold,
                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")),
            F.struct((F.col("k") + 1).cast("int").alias("point"), no_threshold,
                     F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr")))).alias("p")
    ).select("p.*")
    return inner.unionByName(ends)


def area_under_roc_column(scored: DataFrame, score_col: str = "score",
                          name: str = "auc") -> DataFrame:
    """Trapezoid area under the ROC curve, as one row with one column ``name``.

    Each distinct score adds ``neg * (2 * positives_above + pos) / (2 P N)``,
    the trapezoid between its point and the previous one, so the area is a
    plain sum once the positives above each score are known. NULL when only
    one class is present.
    """
    groups = _score_groups(scored, score_col)
    cum = running_sums(groups, "threshold", ["pos"], descending=True, inclusive=False)
    return cum.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (2 * F.col("cum_pos") + F.col("pos"))).cast("double").alias("_a2"),
    ).select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                    F.col("_a2") / (2.0 * F.col("P") * F.col("N"))).alias(name))


def area_under_roc(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """One row: ``auc`` of the score and ``auc_hard`` of the 0/1 prediction."""
    soft = area_under_roc_column(scored, score_col, "auc")
    hard = area_under_roc_column(scored, "prediction", "auc_hard")
    return soft.select("auc", hard.select("auc_hard").scalar().alias("auc_hard"))


def mean_squared_error(scored: DataFrame) -> DataFrame:
    """One row: ``mse``, the mean of (label - prediction)^2; NULL without rows."""
    return scored.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"))


def metrics_report(model: str, metrics: dict[str, DataFrame]) -> DataFrame:
    """Gather one-row metric frames into ``(model, metric, value)`` rows.

    ``metrics`` maps a metric name to a one-row DataFrame with one column.
    """
    rows = [df.select(F.lit(model).alias("model"), F.lit(name).alias("metric"),
                      F.col(df.columns[0]).cast("double").alias("value"))
            for name, df in metrics.items()]
    return reduce(DataFrame.unionByName, rows)
