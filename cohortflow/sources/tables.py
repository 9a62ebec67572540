"""Declared schemas of the raw hospital tables and their loaders.

Each raw table is read from ``<data_dir>/<name>.parquet`` and conformed to
its declared schema: columns are selected by name and cast to the declared
type, and columns the file lacks are filled with typed NULLs. Selecting only
what the schema names lets Spark prune every other column at the scan.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.columns import parse_date_text, parse_integer_text

logger = logging.getLogger(__name__)

L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("row_id", L), ("subject_id", L), ("gender", S), ("dob", TS),
        ("dod", S), ("dod_hosp", S), ("dod_ssn", S), ("expire_flag", I),
    ),
    "admissions": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("admittime", TS),
        ("dischtime", TS), ("deathtime", S), ("admission_type", S),
        ("admission_location", S), ("discharge_location", S), ("insurance", S),
        ("language", S), ("religion", S), ("marital_status", S), ("ethnicity", S),
        ("edregtime", TS), ("edouttime", TS), ("diagnosis", S),
        ("hospital_expire_flag", I), ("has_chartevents_data", I),
    ),
    "chartevents": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("icustay_id", L),
        ("itemid", L), ("charttime", TS), ("storetime", TS), ("cgid", L),
        ("value", S), ("valuenum", D), ("valueuom", S), ("warning", I),
        ("error", I), ("resultstatus", S), ("stopped", S),
    ),
    "diagnoses_icd": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd9_code", S),
    ),
    "procedures_icd": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd9_code", S),
    ),
    "labevents": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", S), ("itemid", L),
        ("charttime", TS), ("value", S), ("valuenum", D), ("valueuom", S), ("flag", S),
    ),
    "prescriptions": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("icustay_id", S),
        ("startdate", TS), ("enddate", TS), ("drug_type", S), ("drug", S),
        ("drug_name_poe", S), ("drug_name_generic", S), ("formulary_drug_cd", S),
        ("gsn", S), ("ndc", S), ("prod_strength", S), ("dose_val_rx", S),
        ("dose_unit_rx", S), ("form_val_disp", S), ("form_unit_disp", S), ("route", S),
    ),
    "dose_corrections": _schema(
        ("row_id", L), ("featurevalue", D), ("noted_at", TS), ("reason", S),
    ),
}

# The seven source tables of the clinical extract.
SOURCE_TABLES = (
    "patients", "admissions", "chartevents", "diagnoses_icd",
    "procedures_icd", "labevents", "prescriptions",
)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Conform raw rows to a declared schema.

    Columns are matched by name, case-insensitively. Present columns are cast
    with ``try_cast`` so a bad value becomes NULL instead of failing the job;
    absent columns become typed NULLs. Extra columns are dropped.
    """
    schema = SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared column types."""
    return conform(spark.read.parquet(table_path(data_dir, table)), table)


class Tables:
    """Lazy accessor for the raw tables of one data folder.

    ``Tables(spark, data_dir).patients`` reads and conforms ``patients`` on
    first use; the same DataFrame is returned afterwards, so one job plan can
    refer to a table several times and let Spark reuse the exchange.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def get(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = load_table(self.spark, self.data_dir, table)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS:
            raise AttributeError(table)
        return self.get(table)


def typed_patients(patients: DataFrame) -> DataFrame:
    """Patients with the death dates held as text converted to timestamps.

    ``valid_dod`` is false when ``dod`` is non-NULL text that did not parse.
    :func:`reported` logs the number of such rows.
    """
    return patients.select(
        "row_id", "subject_id", "gender", "dob",
        parse_date_text("dod").alias("dod"),
        parse_date_text("dod_hosp").alias("dod_hosp"),
        parse_date_text("dod_ssn").alias("dod_ssn"),
        "expire_flag",
        (F.col("dod").isNull() | parse_date_text("dod").isNotNull()).alias("valid_dod"),
    )


def typed_labevents(labevents: DataFrame) -> DataFrame:
    """Lab rows with the stay id held as text converted to an integer.

    ``valid_hadm`` is false when ``hadm_id`` was non-NULL text that did not
    convert (empty text included). :func:`reported`
    logs the number of such rows.
    """
    hadm = parse_integer_text("hadm_id")
    return labevents.select(
        "row_id", "subject_id", hadm.alias("hadm_id"), "itemid", "charttime",
        "value", "valuenum", "valueuom", "flag",
        (F.col("hadm_id").isNull() | hadm.isNotNull()).alias("valid_hadm"),
    )


def invalid_rows(df: DataFrame, flag: str) -> int:
    """How many rows have a false ``flag``, that is a value that did not convert."""
    return df.where(~F.col(flag)).count()


def reported(df: DataFrame, flag: str) -> DataFrame:
    """``df`` itself, after logging how many of its rows did not convert."""
    logger.warning("%d rows have a value that did not convert (%s is false)", invalid_rows(df, flag), flag)
    return df
