"""Shared intermediate results of the clinical flow, built once per job.

``Clinical`` wraps the raw tables of one data folder and builds the derived
DataFrames (index dates, windowed stays, cohort, normalized events, feature
tuples) on first use. A job that needs several of them gets the very same
DataFrame objects, so its plan mentions each scan and aggregate once and
Spark can reuse the exchanges.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import cohort as co
from cohortflow.operators import features as fe
from cohortflow.operators import measurements as me
from cohortflow.operators import stays as st
from cohortflow.session import stored
from cohortflow.sources.tables import Tables


class Clinical:
    """Lazily derived tables of the mortality flow over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)

    # Cohort -----------------------------------------------------------------
    @cached_property
    def indexed(self) -> DataFrame:
        t = self.tables
        return co.with_index_date(t.patients, t.chartevents)

    @cached_property
    def windowed(self) -> DataFrame:
        return co.observation_window(self.tables.admissions, self.indexed)

    @cached_property
    def cohort(self) -> DataFrame:
        t = self.tables
        return co.cohort_patients(t.patients, t.admissions, t.chartevents,
                                  indexed=self.indexed, windowed=self.windowed)

    # Measurements -----------------------------------------------------------
    @cached_property
    def normalized_labs(self) -> DataFrame:
        return me.normalize_labs(self.tables.labevents)

    @cached_property
    def normalized_doses(self) -> DataFrame:
        return me.normalize_doses(self.tables.prescriptions)

    # Extracts ---------------------------------------------------------------
    @cached_property
    def patient_extract(self) -> DataFrame:
        return fe.patient_extract(self.cohort)

    @cached_property
    def lab_extract(self) -> DataFrame:
        return fe.lab_extract(self.normalized_labs)

    @cached_property
    def procedure_counts(self) -> DataFrame:
        t = self.tables
        return st.cohort_procedure_counts(self.cohort, self.windowed, t.diagnoses_icd,
                                          t.procedures_icd)

    # Features ---------------------------------------------------------------
    @cached_property
    def merged_features(self) -> DataFrame:
        # The lab and dose normalizations each run a small job for their unit
        # maxima; they do not depend on each other, so build them together.
        with ThreadPoolExecutor(max_workers=2) as pool:
            labs = pool.submit(lambda: self.lab_extract)
            doses = pool.submit(lambda: self.normalized_doses)
            lab_extract, normalized_doses = labs.result(), doses.result()
        return stored(fe.merge_features(fe.feature_tuples(
            lab_extract, normalized_doses, self.procedure_counts, self.patient_extract)))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return fe.feature_vocabulary(self.merged_features)

    @cached_property
    def vectors(self) -> DataFrame:
        return fe.feature_vectors(self.merged_features, self.vocabulary)
