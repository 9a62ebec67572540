"""Plan shape: no Python per row, no cartesian products, pruned and pushed scans."""

from __future__ import annotations

import pytest

from cohortflow.plans import cohort, features, measurements, stays

PREPARATION_JOBS = [
    cohort.cohort_patients, cohort.observation_window, cohort.removed_admissions,
    stays.cohort_procedure_counts, stays.cohort_labs, stays.cohort_labs_in_window,
    stays.cohort_prescriptions, measurements.normalized_doses, measurements.normalized_labs,
    measurements.apply_dose_corrections, features.merged_feature_tuples, features.feature_vectors,
    features.standardized_features, features.labelled_examples, features.train_test_split,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PREPARATION_JOBS, ids=[j.__name__ for j in PREPARATION_JOBS])
def test_no_python_rows_and_no_cartesian_product(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(cohort.sepsis_patient_count(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    dx = [s for s in scans if "diagnoses_icd" in s]
    assert dx and "seq_num" not in dx[0] and "icd9_code" in dx[0]
    assert "PushedFilters: [In(icd9_code" in dx[0] or "PushedFilters: [IsNotNull" in dx[0]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from cohortflow.operators import measurements as me
    from cohortflow.sources.tables import Tables

    rx = Tables(spark, small_dir).prescriptions
    a = sorted(me.normalize_doses(rx).collect())
    b = sorted(me.normalize_doses(rx.repartition(13)).collect())
    assert a == b


def test_broadcast_only_below_the_bound(spark):
    from pyspark.sql import functions as F

    from cohortflow.operators.ordering import checked_broadcast

    lookup = spark.createDataFrame([(i, i * 10) for i in range(5)], "k int, v int")
    facts = spark.range(100).select((F.col("id") % 5).cast("int").alias("k"))
    small, is_small = checked_broadcast(lookup, max_rows=5)
    large, is_large = checked_broadcast(lookup, max_rows=4)
    assert is_small and not is_large
    hinted = facts.join(small, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in hinted
    assert sorted(facts.join(small, "k").collect()) == sorted(facts.join(large, "k").collect())
