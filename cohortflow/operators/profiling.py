"""Profiles and summaries: row counts, death rates, top codes and sketches.

Everything here is a grouped aggregate that Spark runs as a partial
aggregate per task plus a final merge. The approximate variants use
mergeable sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna
summary behind ``percentile_approx`` for quantiles), so their shuffle carries
one sketch per group and task instead of the distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10_000


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table (``table_name``, ``row_count``)."""
    rows = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
            for name, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)


def preview(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by``: a repeatable first look.

    Planned as a distributed top-k (each task keeps its own ``n`` best rows),
    never as a full sort.
    """
    return df.orderBy(F.col(order_by).asc()).limit(n)


def death_rates(cohort: DataFrame, *keys: str) -> DataFrame:
    """Cohort rows, deaths and death rate per group of ``keys``.

    Rows with a NULL flag count as patients only.
    """
    return (cohort.groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("patients"),
                       F.count(F.when(F.col("expire_flag") == 1, 1)).alias("deaths"))
                  .withColumn("death_rate", F.col("deaths") / F.col("patients")))


def top_codes(procedure_counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` procedure codes with the largest summed count.

    ``rank, icd9_code, total, patients``; ties go to the smaller code text.
    The per-code totals are a grouped aggregate, the selection a distributed
    top-k, and only the ``k`` winners are ranked.
    """
    per_code = (procedure_counts.where(F.col("icd9_code").isNotNull())
                .groupBy("icd9_code")
                .agg(F.sum("featurecount").cast("bigint").alias("total"),
                     # One input row per (subject, code), so this counts
                     # distinct subjects without a distinct aggregate.
                     F.count("subject_id").alias("patients")))
    top = per_code.orderBy(F.col("total").desc(), F.col("icd9_code").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("icd9_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "icd9_code", "total", "patients")


def distinct_patients_per_item(labs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct patients per lab item.

    ``patients`` is a HyperLogLog++ estimate with relative standard deviation
    ``rsd``, kept between 1 and the item's number of rows with a patient,
    bounds the exact count always respects.
    """
    agg = (labs.where(F.col("itemid").isNotNull())
               .groupBy("itemid")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count("subject_id").alias("_with_subject"),
                    F.approx_count_distinct("subject_id", rsd).alias("_est")))
    est = F.least(F.col("_est"), F.col("_with_subject"))
    est = F.when(F.col("_with_subject") > 0, F.greatest(est, F.lit(1))).otherwise(F.lit(0))
    return agg.select("itemid", "rows", est.cast("bigint").alias("patients"))


def value_quantiles(labs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and median of numeric lab values per item.

    ``itemid, n, p25, p50, p75``; ``n`` is exact. The sketch's rank error is
    at most ``n / accuracy``.
    """
    agg = (labs.where(F.col("valuenum").isNotNull())
               .groupBy("itemid")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("valuenum", [0.25, 0.5, 0.75], accuracy).alias("_q")))
    return agg.select("itemid", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))
