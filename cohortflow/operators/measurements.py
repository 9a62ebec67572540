"""Dose and lab value cleaning and normalization.

Free-text dispensed amounts are read as numbers, and both doses and lab
values are scaled by the largest value seen in their unit of measure. The
per-unit maxima are tiny (one row per unit), so they are aggregated with a
map-side partial aggregate, size-checked and broadcast to the event rows
instead of being computed with a window over the unit, which would put every
row of a common unit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import is_plain_number, plain_number, truncated_number, unit_key
from cohortflow.operators.ordering import checked_broadcast

# Lookup tables with at most this many rows are broadcast to the event rows.
MAX_BROADCAST_UNITS = 100_000


def dose_values(rx: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``dose``: the dispensed amount read as a number, NULL if not numeric.

    With ``legacy=True`` the truncating compatibility reading is used instead
    (three characters from the dot, or the first two without one).
    """
    reader = truncated_number if legacy else plain_number
    return rx.withColumn("dose", reader("form_val_disp"))


def dose_unit_max(rx: DataFrame, legacy: bool = False) -> DataFrame:
    """Largest plain-number dispensed amount per unit (``unit``, ``max_dose``).

    Units are compared lower-cased without trailing spaces; a NULL unit is
    kept as its own row. With ``legacy=True`` the maximum is the text that is
    greatest in binary order, so '9' beats '100', read as a number after
    trimming.
    """
    rows = rx.where(is_plain_number("form_val_disp")).select(
        unit_key("form_unit_disp").alias("unit"), "form_val_disp")
    if legacy:
        agg = rows.groupBy("unit").agg(F.max("form_val_disp").alias("_max_text"))
        return agg.select("unit", plain_number("_max_text").alias("max_dose"))
    return rows.groupBy("unit").agg(F.max(plain_number("form_val_disp")).alias("max_dose"))


def normalize_doses(rx: DataFrame, legacy: bool = False, keep_missing: bool = False,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Scale doses by their unit's maximum.

    ``featurevalue`` is dose / maximum when the unit is not NULL and its
    maximum is positive; otherwise the dose stays unscaled. Legacy quotients
    are rounded to 6 places. Rows without a dose are removed unless
    ``keep_missing`` is set, in which case their ``featurevalue`` is NULL.
    Returns ``row_id, subject_id, hadm_id, drug, featurevalue`` and the
    ``extra`` columns of the orders.
    """
    maxima, _ = checked_broadcast(dose_unit_max(rx, legacy), MAX_BROADCAST_UNITS)
    doses = dose_values(rx, legacy).select(
        "row_id", "subject_id", "hadm_id", "drug", "dose", *extra,
        unit_key("form_unit_disp").alias("unit"))
    if not keep_missing:
        doses = doses.where(F.col("dose").isNotNull())
    joined = doses.join(maxima, "unit", "left")
    quotient = F.try_divide(F.col("dose"), F.col("max_dose"))
    if legacy:
        quotient = F.round(quotient, 6)
    value = F.when(F.col("unit").isNotNull() & (F.col("max_dose") > 0), quotient).otherwise(F.col("dose"))
    return joined.select("row_id", "subject_id", "hadm_id", "drug", value.alias("featurevalue"), *extra)


def lab_unit_max(labs: DataFrame) -> DataFrame:
    """Largest non-NULL lab value per unit (``unit``, ``max_value``).

    The maximum is per unit, not per test: tests sharing a unit share it.
    """
    return (labs.where(F.col("valuenum").isNotNull())
                .groupBy(unit_key("valueuom").alias("unit"))
                .agg(F.max("valuenum").alias("max_value")))


def normalize_labs(labs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scale each lab value by its unit's maximum.

    ``featurevalue`` is NULL when the value or unit is missing or the unit's
    maximum is not positive; unlike doses, nothing stays unscaled. Returns
    ``row_id, subject_id, hadm_id, itemid, valuenum, featurevalue`` with
    ``hadm_id`` as stored text, and the ``extra`` columns of the results.
    """
    maxima, _ = checked_broadcast(lab_unit_max(labs), MAX_BROADCAST_UNITS)
    rows = labs.select("row_id", "subject_id", "hadm_id", "itemid", "valuenum", *extra,
                       unit_key("valueuom").alias("unit"))
    joined = rows.join(maxima, "unit", "left")
    value = F.when(
        F.col("valuenum").isNotNull() & F.col("unit").isNotNull() & (F.col("max_value") > 0),
        F.try_divide(F.col("valuenum"), F.col("max_value")))
    return joined.select("row_id", "subject_id", "hadm_id", "itemid", "valuenum",
                         value.alias("featurevalue"), *extra)


def latest_corrections(corrections: DataFrame, with_time: bool = False) -> DataFrame:
    """The correction that wins for each drug order (``row_id``, ``noted_at`` if asked for, ``featurevalue``).

    Only corrections with a value count. The latest ``noted_at`` wins and, on
    a tie, the largest value; repeated identical rows change nothing. The
    choice is a plain ``max`` of a struct, so it aggregates partially on the
    map side however many times one order was corrected.
    """
    best = (corrections.where(F.col("featurevalue").isNotNull() & F.col("row_id").isNotNull())
                       .groupBy("row_id")
                       .agg(F.max(F.struct("noted_at", "featurevalue")).alias("_best")))
    return best.select("row_id", "_best.*") if with_time else \
        best.select("row_id", F.col("_best.featurevalue").alias("featurevalue"))


def apply_dose_corrections(doses: DataFrame, corrections: DataFrame) -> DataFrame:
    """Override normalized doses with the latest manual correction.

    ``doses`` holds every order with its ``featurevalue`` (possibly NULL).
    Corrections for unknown orders are ignored; afterwards orders without a
    value are removed. ``corrected`` tells whether a correction applied.
    """
    fixes = latest_corrections(corrections).withColumnRenamed("featurevalue", "_fix")
    joined = doses.join(fixes, "row_id", "left")
    return (joined.select(
                "row_id", "subject_id", "hadm_id", "drug",
                F.coalesce("_fix", "featurevalue").alias("featurevalue"),
                F.col("_fix").isNotNull().alias("corrected"))
            .where(F.col("featurevalue").isNotNull()))
