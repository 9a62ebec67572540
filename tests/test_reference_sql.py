"""Every job with reference SQL gives the same rows as the SQL run in DuckDB.

The SQL states results as plain multi-way joins over the raw tables, so it
also checks the pre-aggregated join plans, the distributed numbering and the
standardization against a direct formulation. Runs on the smallest scale
folder and on the folder of odd rows (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from cohortflow.plans import cohort, features, history, jobs, measurements, models, stays, timelines
from cohortflow.streaming import jobs as streaming

JOBS = [
    (cohort.last_chart_time, cohort.LAST_CHART_TIME_SQL),
    (cohort.index_date, cohort.INDEX_DATE_SQL),
    (cohort.observation_window, cohort.OBSERVATION_WINDOW_SQL),
    (cohort.removed_admissions, cohort.REMOVED_ADMISSIONS_SQL),
    (cohort.first_admission, cohort.FIRST_ADMISSION_SQL),
    (cohort.first_admit_age, cohort.FIRST_ADMIT_AGE_SQL),
    (cohort.age_groups, cohort.AGE_GROUPS_SQL),
    (cohort.gender_indicator, cohort.GENDER_INDICATOR_SQL),
    (cohort.cohort_patients, cohort.COHORT_PATIENTS_SQL),
    (cohort.age_group_histogram, cohort.AGE_GROUP_HISTOGRAM_SQL),
    (cohort.table_row_counts, cohort.TABLE_ROW_COUNTS_SQL),
    (cohort.sepsis_diagnosis_rows, cohort.SEPSIS_DIAGNOSIS_ROWS_SQL),
    (cohort.patient_diagnoses, cohort.PATIENT_DIAGNOSES_SQL),
    (cohort.sepsis_patient_count, cohort.SEPSIS_PATIENT_COUNT_SQL),
    (cohort.other_code_patient_count, cohort.OTHER_CODE_PATIENT_COUNT_SQL),
    (cohort.admissions_preview, cohort.ADMISSIONS_PREVIEW_SQL),
    (cohort.mortality_by_age_group, cohort.MORTALITY_BY_AGE_GROUP_SQL),
    (cohort.sepsis_mortality_by_age_group, cohort.SEPSIS_MORTALITY_BY_AGE_GROUP_SQL),
    (cohort.patients_typed_load, cohort.PATIENTS_TYPED_LOAD_SQL),
    (cohort.labevents_typed_load, cohort.LABEVENTS_TYPED_LOAD_SQL),
    (cohort.windowed_admissions_snapshot, cohort.WINDOWED_ADMISSIONS_SNAPSHOT_SQL),
    (stays.top_sepsis_procedures, stays.TOP_SEPSIS_PROCEDURES_SQL),
    (stays.cohort_procedure_counts, stays.COHORT_PROCEDURE_COUNTS_SQL),
    (stays.cohort_procedure_counts_once, stays.COHORT_PROCEDURE_COUNTS_ONCE_SQL),
    (stays.procedures_by_admission, stays.PROCEDURES_BY_ADMISSION_SQL),
    (stays.cohort_labs, stays.COHORT_LABS_SQL),
    (stays.cohort_labs_in_window, stays.COHORT_LABS_IN_WINDOW_SQL),
    (stays.cohort_prescriptions, stays.COHORT_PRESCRIPTIONS_SQL),
    (features.constant_event_counts, features.CONSTANT_EVENT_COUNTS_SQL),
    (features.patient_extract, features.PATIENT_EXTRACT_SQL),
    (features.prescription_extract, features.PRESCRIPTION_EXTRACT_SQL),
    (features.lab_extract, features.LAB_EXTRACT_SQL),
    (features.lab_features, features.LAB_FEATURES_SQL),
    (features.prescription_features, features.PRESCRIPTION_FEATURES_SQL),
    (features.procedure_features, features.PROCEDURE_FEATURES_SQL),
    (features.demographic_features, features.DEMOGRAPHIC_FEATURES_SQL),
    (features.demographic_features_legacy, features.DEMOGRAPHIC_FEATURES_LEGACY_SQL),
    (features.merged_feature_tuples, features.MERGED_FEATURE_TUPLES_SQL),
    (features.feature_patients, features.FEATURE_PATIENTS_SQL),
    (features.feature_vocabulary, features.FEATURE_VOCABULARY_SQL),
    (features.feature_support_profile, features.FEATURE_SUPPORT_PROFILE_SQL),
    (features.feature_vectors, features.FEATURE_VECTORS_SQL),
    (features.standardized_features, features.STANDARDIZED_FEATURES_SQL),
    (features.labelled_examples, features.LABELLED_EXAMPLES_SQL),
    (features.train_test_split, features.TRAIN_TEST_SPLIT_SQL),
    (features.extract_csv_reload, features.EXTRACT_CSV_RELOAD_SQL),
    (features.libsvm_export_reload, features.LIBSVM_EXPORT_RELOAD_SQL),
    (features.feature_tuples_text_export, features.FEATURE_TUPLES_TEXT_EXPORT_SQL),
    (measurements.dose_values, measurements.DOSE_VALUES_SQL),
    (measurements.dose_values_legacy, measurements.DOSE_VALUES_LEGACY_SQL),
    (measurements.dose_unit_max, measurements.DOSE_UNIT_MAX_SQL),
    (measurements.dose_unit_max_legacy, measurements.DOSE_UNIT_MAX_LEGACY_SQL),
    (measurements.normalized_doses, measurements.NORMALIZED_DOSES_SQL),
    (measurements.normalized_doses_legacy, measurements.NORMALIZED_DOSES_LEGACY_SQL),
    (measurements.lab_unit_max, measurements.LAB_UNIT_MAX_SQL),
    (measurements.normalized_labs, measurements.NORMALIZED_LABS_SQL),
    (measurements.apply_dose_corrections, measurements.APPLY_DOSE_CORRECTIONS_SQL),
    (models.rule_classification_metrics, models.RULE_CLASSIFICATION_METRICS_SQL),
    (models.rule_roc_curve, models.RULE_ROC_CURVE_SQL),
    (models.rule_area_under_roc, models.RULE_AREA_UNDER_ROC_SQL),
    (models.rule_mean_squared_error, models.RULE_MEAN_SQUARED_ERROR_SQL),
    (models.rule_metrics_report, models.RULE_METRICS_REPORT_SQL),
    (jobs.clinical_extracts_export, jobs.CLINICAL_EXTRACTS_EXPORT_SQL),
    (jobs.feature_matrix_build, jobs.FEATURE_MATRIX_BUILD_SQL),
    (history.cohort_attrition, history.COHORT_ATTRITION_SQL),
    (history.raw_record_quarantine, history.RAW_RECORD_QUARANTINE_SQL),
    (history.windowed_event_features, history.WINDOWED_EVENT_FEATURES_SQL),
    (history.chart_event_features, history.CHART_EVENT_FEATURES_SQL),
    (history.sepsis_feature_matrix, history.SEPSIS_FEATURE_MATRIX_SQL),
    (history.first_hours_measurements, history.FIRST_HOURS_MEASUREMENTS_SQL),
    (streaming.streaming_index_dates, streaming.STREAMING_INDEX_DATES_SQL),
    (timelines.lab_values_before_orders, timelines.LAB_VALUES_BEFORE_ORDERS_SQL),
    (timelines.drug_exposure_episodes, timelines.DRUG_EXPOSURE_EPISODES_SQL),
    (timelines.drugs_given_together, timelines.DRUGS_GIVEN_TOGETHER_SQL),
    (timelines.hourly_chart_series, timelines.HOURLY_CHART_SERIES_SQL),
    (timelines.survival_curves, timelines.SURVIVAL_CURVES_SQL),
    (streaming.streaming_lab_event_counts, streaming.STREAMING_LAB_EVENT_COUNTS_SQL),
    (streaming.streaming_labs_after_orders, streaming.STREAMING_LABS_AFTER_ORDERS_SQL),
    (streaming.feature_table_refresh, streaming.FEATURE_TABLE_REFRESH_SQL),
]

IDS = [job.__name__ for job, _ in JOBS]


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_small_scale(spark, small_dir, small_duck, job, sql):
    assert_same(job(spark, small_dir), small_duck, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)
