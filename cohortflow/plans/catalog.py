"""Catalog of the jobs by name, for the command line and for scheduling tools.

Each entry maps a job name to its function of ``(spark, data_dir)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans import cohort, features, history, jobs, measurements, models, stays, timelines
from cohortflow.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "cohort_procedure_counts": stays.cohort_procedure_counts,
    "last_chart_time": cohort.last_chart_time,
    "index_date": cohort.index_date,
    "observation_window": cohort.observation_window,
    "removed_admissions": cohort.removed_admissions,
    "first_admission": cohort.first_admission,
    "first_admit_age": cohort.first_admit_age,
    "age_groups": cohort.age_groups,
    "gender_indicator": cohort.gender_indicator,
    "cohort_patients": cohort.cohort_patients,
    "age_group_histogram": cohort.age_group_histogram,
    "table_row_counts": cohort.table_row_counts,
    "sepsis_diagnosis_rows": cohort.sepsis_diagnosis_rows,
    "patient_diagnoses": cohort.patient_diagnoses,
    "sepsis_patient_count": cohort.sepsis_patient_count,
    "other_code_patient_count": cohort.other_code_patient_count,
    "sepsis_patient_count_approx": cohort.sepsis_patient_count_approx,
    "admissions_preview": cohort.admissions_preview,
    "mortality_by_age_group": cohort.mortality_by_age_group,
    "sepsis_mortality_by_age_group": cohort.sepsis_mortality_by_age_group,
    "patients_typed_load": cohort.patients_typed_load,
    "labevents_typed_load": cohort.labevents_typed_load,
    "windowed_admissions_snapshot": cohort.windowed_admissions_snapshot,
    "top_sepsis_procedures": stays.top_sepsis_procedures,
    "cohort_procedure_counts_once": stays.cohort_procedure_counts_once,
    "procedures_by_admission": stays.procedures_by_admission,
    "cohort_labs": stays.cohort_labs,
    "cohort_labs_in_window": stays.cohort_labs_in_window,
    "cohort_prescriptions": stays.cohort_prescriptions,
    "constant_event_counts": features.constant_event_counts,
    "patient_extract": features.patient_extract,
    "prescription_extract": features.prescription_extract,
    "lab_extract": features.lab_extract,
    "lab_features": features.lab_features,
    "prescription_features": features.prescription_features,
    "procedure_features": features.procedure_features,
    "demographic_features": features.demographic_features,
    "demographic_features_legacy": features.demographic_features_legacy,
    "merged_feature_tuples": features.merged_feature_tuples,
    "feature_patients": features.feature_patients,
    "feature_vocabulary": features.feature_vocabulary,
    "feature_support_profile": features.feature_support_profile,
    "feature_vectors": features.feature_vectors,
    "standardized_features": features.standardized_features,
    "labelled_examples": features.labelled_examples,
    "train_test_split": features.train_test_split,
    "extract_csv_reload": features.extract_csv_reload,
    "libsvm_export_reload": features.libsvm_export_reload,
    "feature_tuples_text_export": features.feature_tuples_text_export,
    "dose_values": measurements.dose_values,
    "dose_values_legacy": measurements.dose_values_legacy,
    "dose_unit_max": measurements.dose_unit_max,
    "dose_unit_max_legacy": measurements.dose_unit_max_legacy,
    "normalized_doses": measurements.normalized_doses,
    "normalized_doses_legacy": measurements.normalized_doses_legacy,
    "lab_unit_max": measurements.lab_unit_max,
    "normalized_labs": measurements.normalized_labs,
    "apply_dose_corrections": measurements.apply_dose_corrections,
    "lab_value_quantiles_approx": measurements.lab_value_quantiles_approx,
    "distinct_patients_per_lab_item_approx": measurements.distinct_patients_per_lab_item_approx,
    "logistic_model_scores": models.logistic_model_scores,
    "regularized_logistic_scores": models.regularized_logistic_scores,
    "forest_regressor_scores": models.forest_regressor_scores,
    "linear_svm_scores": models.linear_svm_scores,
    "forest_classifier_scores": models.forest_classifier_scores,
    "model_store_rescore": models.model_store_rescore,
    "rule_classification_metrics": models.rule_classification_metrics,
    "rule_roc_curve": models.rule_roc_curve,
    "rule_area_under_roc": models.rule_area_under_roc,
    "rule_mean_squared_error": models.rule_mean_squared_error,
    "rule_metrics_report": models.rule_metrics_report,
    "clinical_extracts_export": jobs.clinical_extracts_export,
    "feature_matrix_build": jobs.feature_matrix_build,
    "mortality_model_run": jobs.mortality_model_run,
    "cohort_attrition": history.cohort_attrition,
    "raw_record_quarantine": history.raw_record_quarantine,
    "windowed_event_features": history.windowed_event_features,
    "chart_event_features": history.chart_event_features,
    "sepsis_feature_matrix": history.sepsis_feature_matrix,
    "sepsis_mortality_run": history.sepsis_mortality_run,
    "first_hours_measurements": history.first_hours_measurements,
    "hospital_death_run": history.hospital_death_run,
    "streaming_index_dates": streaming.streaming_index_dates,
    "lab_values_before_orders": timelines.lab_values_before_orders,
    "drug_exposure_episodes": timelines.drug_exposure_episodes,
    "drugs_given_together": timelines.drugs_given_together,
    "frequent_drug_sequences": timelines.frequent_drug_sequences,
    "active_patients_by_period_approx": timelines.active_patients_by_period_approx,
    "hourly_chart_series": timelines.hourly_chart_series,
    "survival_curves": timelines.survival_curves,
    "death_hazard_ratios": timelines.death_hazard_ratios,
    "matched_sepsis_controls": timelines.matched_sepsis_controls,
    "same_person_links": timelines.same_person_links,
    "streaming_lab_event_counts": streaming.streaming_lab_event_counts,
    "streaming_labs_after_orders": streaming.streaming_labs_after_orders,
    "feature_table_refresh": streaming.feature_table_refresh,
}
