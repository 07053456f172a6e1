"""Each exact job equals its reference SQL on DuckDB, on the regular and the odd tables."""

import os

import pytest

from assaylab.plans import followup, impute, prepare, reference_sql as rs, screen

from .compare import assert_same, duck

CASES = [
    ("ingest_measurements", prepare.ingest_measurements, rs.INGEST_MEASUREMENTS_SQL,
     ["sample_id", "run_id", "probe_id"]),
    ("measurement_quarantine", prepare.measurement_quarantine, rs.MEASUREMENT_QUARANTINE_SQL,
     ["sample_id", "run_id", "probe_id"]),
    ("delivery_audit", prepare.delivery_audit, rs.DELIVERY_AUDIT_SQL, ["run_id"]),
    ("sample_probe_matrix", prepare.sample_probe_matrix, rs.SAMPLE_PROBE_MATRIX_SQL,
     ["sample_id", "probe_id"]),
    ("chip_corrected_values", prepare.chip_corrected_values, rs.CHIP_CORRECTED_VALUES_SQL, ["sample_id", "run_id", "probe_id"]),
    ("quantile_normalized_values", prepare.quantile_normalized_values, rs.QUANTILE_NORMALIZED_VALUES_SQL, ["sample_id", "run_id", "probe_id"]),
    ("patient_groups", impute.patient_groups, rs.PATIENT_GROUPS_SQL, ["sample_id"]),
    ("arm_differences", lambda spark, root: screen.arm_specific_markers(spark, root).drop("p_value"), rs.ARM_DIFFERENCES_SQL,
     ["probe_id", "treatment_arm"]),
    ("clinical_response", followup.clinical_response, rs.CLINICAL_RESPONSE_SQL, ["sample_id"]),
    ("cohort_as_of", followup.cohort_as_of, rs.COHORT_AS_OF_SQL, ["sample_id"]),
    ("sample_outliers", screen.sample_outliers, rs.SAMPLE_OUTLIERS_SQL, ["sample_id"]),
    ("coexpression_partners", screen.coexpression_partners, rs.COEXPRESSION_PARTNERS_SQL, ["probe_id", "rank"]),
    ("replicate_concordance", prepare.replicate_concordance, rs.REPLICATE_CONCORDANCE_SQL,
     ["sample_id", "run_id"]),
    ("run_drift", prepare.run_drift, rs.RUN_DRIFT_SQL, ["run_id"]),
    ("preprocess_metadata", prepare.preprocess_metadata, rs.PREPROCESS_METADATA_SQL, ["sample_id"]),
    ("encode_gender", prepare.encode_gender, rs.GENDER_DICTIONARY_SQL, ["gender"]),
    ("upsert_labels", prepare.upsert_labels, rs.UPSERT_LABELS_SQL, ["sample_id"]),
    ("feature_catalogue", prepare.feature_catalogue, rs.FEATURE_CATALOGUE_SQL, ["feature"]),
    ("join_metadata", prepare.join_metadata, rs.JOIN_METADATA_SQL, ["sample_id"]),
    ("drop_unreliable_samples", prepare.drop_unreliable_samples, rs.DROP_UNRELIABLE_SAMPLES_SQL,
     ["sample_id"]),
    ("zscore_features", prepare.zscore_features, rs.ZSCORE_FEATURES_SQL, ["sample_id", "probe_id"]),
    ("zscore_covariate", prepare.zscore_covariate, rs.ZSCORE_COVARIATE_SQL, ["sample_id"]),
    ("scaler_fit", prepare.scaler_fit, rs.SCALER_FIT_SQL, ["probe_id"]),
    ("zscore_selected", prepare.zscore_selected, rs.ZSCORE_SELECTED_SQL, ["sample_id", "probe_id"]),
    ("panel_coverage", prepare.panel_coverage, rs.PANEL_COVERAGE_SQL, ["panel_id", "position"]),
    ("project_features", prepare.project_features, rs.PROJECT_FEATURES_SQL, ["sample_id", "feature_pos"]),
    ("corr_pearson", screen.corr_pearson, rs.CORR_PEARSON_SQL, ["probe_id"]),
    ("corr_spearman", screen.corr_spearman, rs.CORR_SPEARMAN_SQL, ["probe_id"]),
    ("corr_kendall", screen.corr_kendall, rs.CORR_KENDALL_SQL, ["probe_id"]),
    ("anova_f", screen.anova_f, rs.ANOVA_F_SQL, ["probe_id"]),
    ("probe_roc_auc", screen.probe_roc_auc, rs.PROBE_ROC_AUC_SQL, ["probe_id"]),
    ("top_correlations", screen.top_correlations, rs.TOP_CORRELATIONS_SQL, ["direction", "rank"]),
    ("feature_corr_matrix", screen.feature_corr_matrix, rs.FEATURE_CORR_MATRIX_SQL,
     ["probe_a", "probe_b"]),
    ("response_crosstab", screen.response_crosstab, rs.RESPONSE_CROSSTAB_SQL, ["y", "gender"]),
    ("das_box_stats", screen.das_box_stats, rs.DAS_BOX_STATS_SQL, ["y"]),
    ("probe_histogram", screen.probe_histogram, rs.PROBE_HISTOGRAM_SQL, ["bin"]),
    ("ranked_value_profile", screen.ranked_value_profile, rs.RANKED_VALUE_PROFILE_SQL,
     ["probe_id", "position"]),
    ("probe_confusion_matrix", screen.probe_confusion_matrix, rs.PROBE_CONFUSION_MATRIX_SQL,
     ["probe_id"]),
    ("probe_classification_rates", screen.probe_classification_rates,
     rs.PROBE_CLASSIFICATION_RATES_SQL, ["probe_id"]),
    ("nearest_neighbor_report", impute.nearest_neighbor_report, rs.NEAREST_NEIGHBOR_REPORT_SQL,
     ["sample_id"]),
    ("impute_labels", impute.impute_labels, rs.IMPUTE_LABELS_SQL, ["sample_id", "variant"]),
    ("prepare_cohort", impute.prepare_cohort, rs.PREPARE_COHORT_SQL, ["sample_id"]),
    ("prepared_table_roundtrip", impute.prepared_table_roundtrip, rs.PREPARED_TABLE_ROUNDTRIP_SQL,
     ["sample_id", "probe_id"]),
    ("holdout_split", impute.holdout_split, rs.HOLDOUT_SPLIT_SQL, ["sample_id"]),
    ("kfold_split", impute.kfold_split, rs.KFOLD_SPLIT_SQL, ["sample_id"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cohort_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, cohort_dir, name, job, sql, key):
    con = duck(cohort_dir)
    assert_same(job(spark, cohort_dir), con, sql, key, tol=1e-8)
