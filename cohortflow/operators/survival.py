"""Survival from first admission on: curves per age band, and hazards by Cox regression.

A patient who did not die is followed only up to the last charted event, and
counts as at risk until then. Rows are first counted by length in days and
the few values that matter, so all later steps work on tables whose size is
set by the calendar, not by the number of patients.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.columns import SEPSIS_CODES, parse_date_text
from cohortflow.operators.cohort import first_admissions_all, last_chart_times, sepsis_diagnoses
from cohortflow.session import stored

COVARIATES = ("gender", "age_group", "sepsis")
MOST_STEPS = 50


def followed_patients(cohort: DataFrame, patients: DataFrame, admissions: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Cohort rows with ``length`` in days and ``died`` (0 or 1) added, and the time of the first stay (``since``).

    The dead are followed until their death, survivors until their last chart
    time. Rows without an outcome or an end, or with an end before the first
    stay, are left out.
    """
    end = F.when(F.col("expire_flag") == 1, parse_date_text("dod")).when(F.col("expire_flag") == 0, F.col("last_charttime"))
    return cohort.join(patients.select("row_id", "dod"), "row_id") \
        .join(first_admissions_all(admissions).withColumnRenamed("first_admittime", "since"), "subject_id") \
        .join(last_chart_times(chartevents), "subject_id", "left") \
        .select(*cohort.columns, "since", F.datediff(end, "since").alias("length"), F.col("expire_flag").alias("died")).where("length >= 0")


def survival_curves(followed: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of each age band: ``age_group, day, at_risk, deaths, survival``.

    One row for each day on which someone of the band dies. ``survival`` is
    the chance to live beyond that day.
    """
    days = followed.groupBy("age_group", F.col("length").alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.sum("died").cast("bigint").alias("deaths"))
    band = Window.partitionBy("age_group")
    return days.withColumn("at_risk", F.sum("rows").over(band.orderBy(F.desc("day")))).where("deaths > 0") \
        .withColumn("survival", F.product(1 - F.col("deaths") / F.col("at_risk")).over(band.orderBy("day"))) \
        .select("age_group", "day", "at_risk", "deaths", "survival")


def with_covariates(followed: DataFrame, admissions: DataFrame, diagnoses: DataFrame, codes=SEPSIS_CODES) -> DataFrame:
    """``length, died`` and the numbers ``gender``, ``age_group`` and ``sepsis`` of rows with a known gender.

    ``sepsis`` is 1 if a stay that began with the patient's first admission
    has a sepsis diagnosis.
    """
    septic = admissions.join(sepsis_diagnoses(diagnoses, codes), "hadm_id", "left_semi") \
        .select("subject_id", F.col("admittime").alias("since"), F.lit(1).alias("sepsis")).distinct()
    return followed.where("gender_indicator is not null").join(septic, ["subject_id", "since"], "left").select(
        "length", "died", F.col("gender_indicator").alias("gender"), F.col("age_group_indicator").alias("age_group"), F.coalesce("sepsis", F.lit(0)).alias("sepsis"))


def cox_step(counts: DataFrame, names: tuple[str, ...], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood at ``weights``, its slope and its negative curvature.

    ``counts`` has ``length``, the covariates, ``rows`` and ``deaths``. Risk
    sets are running sums from the longest length down.
    """
    score = sum((F.col(name) * float(w) for name, w in zip(names, weights)), F.lit(0.0))
    risk = F.col("rows") * F.exp("score")
    pairs = list(combinations_with_replacement(names, 2))
    sums = {"s": risk, **{f"s_{a}": risk * F.col(a) for a in names}, **{f"s_{a}_{b}": risk * F.col(a) * F.col(b) for a, b in pairs}}
    by_day = counts.withColumn("score", score).groupBy("length").agg(
        F.sum("deaths").alias("deaths"), F.sum(F.col("deaths") * F.col("score")).alias("scored"),
        *[F.sum(F.col("deaths") * F.col(a)).alias(f"x_{a}") for a in names], *[F.sum(v).alias(k) for k, v in sums.items()])
    # One row a day: the whole calendar fits one task.
    longer = Window.orderBy(F.desc("length"))
    at_risk = by_day.select("deaths", "scored", *[f"x_{a}" for a in names], *[F.sum(k).over(longer).alias(k) for k in sums]).where("deaths > 0")
    mean = {a: F.col(f"s_{a}") / F.col("s") for a in names}
    total = at_risk.agg(
        F.sum(F.col("scored") - F.col("deaths") * F.ln("s")), *[F.sum(F.col(f"x_{a}") - F.col("deaths") * mean[a]) for a in names],
        *[F.sum(F.col("deaths") * (F.col(f"s_{a}_{b}") / F.col("s") - mean[a] * mean[b])) for a, b in pairs]).first()
    values, n = [float(v or 0) for v in total], len(names)
    curvature = np.zeros((n, n))
    for (a, b), value in zip(pairs, values[1 + n:]):
        curvature[names.index(a), names.index(b)] = curvature[names.index(b), names.index(a)] = value
    return values[0], np.array(values[1:1 + n]), curvature


def cox_regression(rows: DataFrame, names: tuple[str, ...] = COVARIATES) -> DataFrame:
    """``covariate, weight, standard_error, hazard_ratio`` by Newton's method.

    ``rows`` has ``length``, ``died`` and the named numbers. A step that makes
    the likelihood worse is halved. Where no single finite maximum exists, for
    one if nobody died, the result is where the search ended.
    """
    counts = stored(rows.groupBy("length", *names).agg(F.count(F.lit(1)).alias("rows"), F.sum("died").alias("deaths")))
    weights = np.zeros(len(names))
    likelihood, slope, curvature = cox_step(counts, names, weights)
    for _ in range(MOST_STEPS):
        step = np.linalg.pinv(curvature) @ slope
        if np.abs(step).max() < 1e-9:
            break
        found = cox_step(counts, names, weights + step)
        while found[0] < likelihood - 1e-9 * abs(likelihood) and np.abs(step).max() > 1e-9:
            step = step / 2
            found = cox_step(counts, names, weights + step)
        weights, (likelihood, slope, curvature) = weights + step, found
    errors = np.sqrt(np.maximum(0, np.diag(np.linalg.pinv(curvature))))
    return rows.sparkSession.createDataFrame(
        [(name, float(w), float(e), float(np.exp(w))) for name, w, e in zip(names, weights, errors)],
        "covariate string, weight double, standard_error double, hazard_ratio double")
