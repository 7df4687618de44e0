"""Each job compared with its reference SQL on the smallest folder and on the odd-rows folder."""

import os

import pytest

from compare import assert_matches
from riskloom.plans import explore, explore_sql, guidance, guidance_sql, incremental, incremental_sql, modeling, modeling_sql, prepare, \
    prepare_sql, sensors_sql

CASES = [
    (prepare.extract_incidents, prepare_sql.EXTRACT_INCIDENTS_SQL),
    (prepare.extract_yearly, prepare_sql.EXTRACT_YEARLY_SQL),
    (prepare.union_slices, prepare_sql.UNION_SLICES_SQL),
    (explore.station_health, sensors_sql.STATION_HEALTH_SQL),
    (explore.antecedent_rain, sensors_sql.ANTECEDENT_RAIN_SQL),
    (explore.point_in_time_panel, sensors_sql.POINT_IN_TIME_PANEL_SQL),
    (guidance.neighbour_check, guidance_sql.NEIGHBOUR_CHECK_SQL),
    (guidance.rain_triggers, guidance_sql.RAIN_TRIGGERS_SQL),
    (guidance.feature_drift, guidance_sql.FEATURE_DRIFT_SQL),
    (explore.covered_entities, explore_sql.COVERED_ENTITIES_SQL),
    (explore.uncovered_entities, explore_sql.UNCOVERED_ENTITIES_SQL),
    (prepare.normalize_keys, prepare_sql.NORMALIZE_KEYS_SQL),
    (prepare.normalize_types, prepare_sql.NORMALIZE_TYPES_SQL),
    (prepare.clean_readings, prepare_sql.CLEAN_READINGS_SQL),
    (prepare.scan_csv, prepare_sql.LOAD_RAW_FEEDS_SQL),
    (prepare.reading_drop_counts, prepare_sql.READING_DROP_COUNTS_SQL),
    (prepare.clean_incidents, prepare_sql.CLEAN_INCIDENTS_SQL),
    (prepare.severity_index, prepare_sql.SEVERITY_INDEX_SQL),
    (prepare.monthly_entity_stats, prepare_sql.MONTHLY_ENTITY_STATS_SQL),
    (prepare.monthly_region_stats, prepare_sql.MONTHLY_REGION_STATS_SQL),
    (prepare.reading_anomalies, prepare_sql.READING_ANOMALIES_SQL),
    (prepare.anomaly_rate, prepare_sql.ANOMALY_RATE_SQL),
    (prepare.dense_panel, prepare_sql.DENSE_PANEL_SQL),
    (prepare.fallback_join, prepare_sql.FALLBACK_JOIN_SQL),
    (prepare.panel_features, prepare_sql.PANEL_FEATURES_SQL),
    (prepare.calendar_features, prepare_sql.CALENDAR_FEATURES_SQL),
    (explore.station_centroids, explore_sql.STATION_CENTROIDS_SQL),
    (explore.pair_distances, explore_sql.PAIR_DISTANCES_SQL),
    (explore.station_map, explore_sql.STATION_MAP_SQL),
    (explore.nearby_listing, explore_sql.NEARBY_LISTING_SQL),
    (explore.station_coverage, explore_sql.STATION_COVERAGE_SQL),
    (explore.coverage_flags, explore_sql.COVERAGE_FLAGS_SQL),
    (explore.key_universe, explore_sql.KEY_UNIVERSE_SQL),
    (explore.incident_enrichment, explore_sql.INCIDENT_ENRICHMENT_SQL),
    (explore.match_coverage, explore_sql.MATCH_COVERAGE_SQL),
    (explore.category_counts, explore_sql.CATEGORY_COUNTS_SQL),
    (explore.top_categories, explore_sql.TOP_CATEGORIES_SQL),
    (explore.seasonality, explore_sql.SEASONALITY_SQL),
    (explore.type_month_crosstab, explore_sql.TYPE_MONTH_CROSSTAB_SQL),
    (explore.impact_summary, explore_sql.IMPACT_SUMMARY_SQL),
    (explore.top_severe, explore_sql.TOP_SEVERE_SQL),
    (explore.dataset_profile, explore_sql.DATASET_PROFILE_SQL),
    (explore.value_histogram, explore_sql.VALUE_HISTOGRAM_SQL),
    (explore.aligned_series, explore_sql.ALIGNED_SERIES_SQL),
    (explore.correlation_matrix, explore_sql.CORRELATION_MATRIX_SQL),
    (explore.conditions_by_type, explore_sql.CONDITIONS_BY_TYPE_SQL),
    (explore.box_stats, explore_sql.BOX_STATS_SQL),
    (explore.incident_month_contrast, explore_sql.INCIDENT_MONTH_CONTRAST_SQL),
    (explore.observed_balance, explore_sql.OBSERVED_BALANCE_SQL),
    (explore.late_arrival_audit, explore_sql.LATE_ARRIVAL_AUDIT_SQL),
    (modeling.model_feature_matrix, modeling_sql.MODEL_FEATURE_MATRIX_SQL),
    (modeling.validation_split, modeling_sql.VALIDATION_SPLIT_SQL),
    (modeling.class_balance, modeling_sql.CLASS_BALANCE_SQL),
    (modeling.type_labels, modeling_sql.TYPE_LABELS_SQL),
    (modeling.entity_profiles, modeling_sql.ENTITY_PROFILES_SQL),
    (modeling.lead_targets, modeling_sql.LEAD_TARGETS_SQL),
    (incremental.reading_upsert, incremental_sql.READING_UPSERT_SQL),
    (incremental.incident_upsert, incremental_sql.INCIDENT_UPSERT_SQL),
    (incremental.incident_stream_counts, incremental_sql.INCIDENT_STREAM_COUNTS_SQL),
    (incremental.reading_stream_monthly, incremental_sql.READING_STREAM_MONTHLY_SQL),
    (incremental.stream_anomaly_flags, incremental_sql.STREAM_ANOMALY_FLAGS_SQL),
]


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    for folder in _folders(data_root):
        assert_matches(job(spark, folder), sql, folder)
