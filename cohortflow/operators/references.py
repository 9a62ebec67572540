"""Raw clinical rows whose patient or stay reference does not hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.columns import parse_integer_text


def faulty_references(rows: DataFrame, patients: DataFrame, admissions: DataFrame, needs_stay: bool = True) -> DataFrame:
    """The rows with a wrong ``subject_id`` or ``hadm_id``, all columns kept, and their ``problem``.

    ``problem`` is the first that applies: ``unknown_patient``,
    ``missing_stay`` (only with ``needs_stay``), ``unknown_stay`` or
    ``wrong_patient`` (the stay exists, but not for this patient). A stay id
    held as text counts when, trimmed, it is a whole number.

    Each distinct pair of patient and stay is judged once. The rows then meet
    only the pairs found faulty, so a clean table is not shuffled as a whole.
    """
    text = isinstance(rows.schema["hadm_id"].dataType, T.StringType)
    stay = parse_integer_text("hadm_id") if text else F.col("hadm_id")
    pairs = rows.select(F.col("subject_id").alias("_subject"), F.col("hadm_id").alias("_hadm"), stay.alias("_stay")).distinct()
    known = patients.select(F.col("subject_id").alias("_subject"), F.lit(True).alias("_patient")).distinct()
    stays = admissions.select(F.col("hadm_id").alias("_stay"), F.lit(True).alias("_known_stay")).distinct()
    own = admissions.select(F.col("hadm_id").alias("_stay"), F.col("subject_id").alias("_subject"), F.lit(True).alias("_own_stay")).distinct()
    no_stay = F.col("_hadm").isNull()
    problem = F.when(F.col("_patient").isNull(), "unknown_patient") \
        .when(no_stay, F.lit("missing_stay" if needs_stay else None)) \
        .when(F.col("_known_stay").isNull(), "unknown_stay") \
        .when(F.col("_own_stay").isNull(), "wrong_patient")
    faulty = pairs.join(known, "_subject", "left").join(stays, "_stay", "left").join(own, ["_stay", "_subject"], "left") \
        .select("_subject", "_hadm", problem.alias("problem")).where("problem is not null")
    return rows.join(faulty, rows["subject_id"].eqNullSafe(faulty["_subject"]) & rows["hadm_id"].eqNullSafe(faulty["_hadm"])) \
        .drop("_subject", "_hadm")
