"""Tests that compare each SQL-expressible query with its reference SQL on a sample extract."""

import pytest

from gaugewell.queries import (
    dashboard,
    dashboard_sql,
    devices,
    devices_sql,
    evaluation,
    evaluation_sql,
    gold,
    gold_sql,
    ingest,
    ingest_sql,
    merges,
    merges_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from tests.comparing import assert_rows_equal, run_sql

REFERENCE_SQL = {
    ingest.bridge_mqtt_to_raw: ingest_sql.FORWARDED_MESSAGES,
    ingest.route_mqtt_by_rules: ingest_sql.ROUTED_MESSAGES,
    ingest.enrich_raw_stream: ingest_sql.ENRICHED_EVENTS,
    ingest.quarantine_raw_rejects: ingest_sql.REJECTED_RECORDS,
    ingest.ingest_bronze_stream: ingest_sql.BRONZE_ROWS,
    ingest.clean_silver_stream: ingest_sql.SILVER_ROWS,
    ingest.quarantine_silver_drops: ingest_sql.DROPPED_READINGS,
    ingest.dedup_readings_stream: ingest_sql.DISTINCT_READINGS,
    quality.unrouted_topics: quality_sql.UNROUTED_TOPICS,
    quality.sender_quality: quality_sql.SENDER_QUALITY,
    quality.heavy_senders: quality_sql.HOT_KEYS,
    quality.raw_partition_load: quality_sql.PARTITION_LOAD,
    quality.payload_field_profile: quality_sql.FIELD_PROFILE,
    quality.ingest_funnel_hourly: quality_sql.HOURLY_FUNNEL,
    quality.device_clock_offsets: quality_sql.CLOCK_SKEW,
    quality.risk_score_audit: quality_sql.RISK_AUDIT,
    gold.gold_metrics_stream: gold_sql.CLOSED_WINDOWS,
    gold.raw_to_gold_stream: gold_sql.CLOSED_WINDOWS_OF_PAYLOADS,
    gold.gold_metrics_tumbling: gold_sql.TUMBLING_WINDOWS,
    gold.gold_metrics_backfill: gold_sql.ALL_WINDOWS,
    gold.gold_scheduled_replay: gold_sql.SCHEDULED_WINDOWS,
    gold.gold_repair_late_windows: gold_sql.LATE_CORRECTIONS,
    gold.late_reading_losses: gold_sql.LATE_READING_COUNTS,
    gold.lateness_allowance_sweep: gold_sql.ALLOWED_LATENESS_SWEEP,
    devices.device_rollups: devices_sql.ROLLUPS,
    devices.device_latest_state_stream: devices_sql.LATEST_READINGS,
    devices.risk_alerts_stream: devices_sql.RISK_ALERTS,
    devices.device_outages: devices_sql.OUTAGES,
    devices.stuck_sensor_runs: devices_sql.STUCK_RUNS,
    devices.anomaly_episodes: devices_sql.EPISODES,
    devices.linked_failure_groups: devices_sql.LINKED_GROUPS,
    merges.upsert_scores: merges_sql.SCORES_AFTER_MERGE,
    merges.upsert_scores_stream: merges_sql.LATEST_SCORES,
    merges.anomaly_rate_hourly_stream: merges_sql.HOURLY_RATES_OF_LATEST_SCORES,
    merges.upsert_conflicts: merges_sql.MERGE_CONFLICTS,
    merges.upsert_verdict_changes: merges_sql.PREDICTION_CHANGES,
    dashboard.anomaly_rate_hourly: dashboard_sql.HOURLY_RATES,
    dashboard.top_risky_devices_24h: dashboard_sql.TOP_RISKY_DEVICES,
    dashboard.recent_anomalies_24h: dashboard_sql.LATEST_ANOMALIES,
    dashboard.temp_vs_anomaly: dashboard_sql.SENSORS_VS_SCORE,
    dashboard.publish_dashboard_views: dashboard_sql.VIEW_TOTALS,
    dashboard.temp_score_heatmap: dashboard_sql.HEATMAP,
    dashboard.metric_score_correlation: dashboard_sql.CORRELATIONS,
    training.training_set_weighted: training_sql.WEIGHTED_TRAINING_SET,
    training.label_distribution: training_sql.LABEL_DISTRIBUTION,
    training.label_threshold_sweep: training_sql.THRESHOLD_SWEEP,
    scoring.promote_latest_version: scoring_sql.PROMOTIONS,
    scoring.score_with_champion: scoring_sql.CHAMPION_SCORES,
    scoring.score_new_windows_stream: scoring_sql.NEW_SCORES,
    scoring.explain_anomaly_scores: scoring_sql.CONTRIBUTIONS,
    scoring.score_readings_stream: scoring_sql.MODEL_ALERTS,
    scoring.compare_model_versions: scoring_sql.VERSION_COMPARISON,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_MATRIX,
    evaluation.roc_auc: evaluation_sql.ROC_AUCS,
    evaluation.score_threshold_curve: evaluation_sql.THRESHOLD_CURVE,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    evaluation.scoring_coverage: evaluation_sql.COVERAGE,
    evaluation.feature_drift: evaluation_sql.DRIFT,
    ingest.replay_quarantined_records: ingest_sql.QUARANTINED_RECORD_OUTCOMES,
    dashboard.dashboard_across_sessions: dashboard_sql.ROWS_AT_EACH_REFRESH,
    scoring.rollback_champion: scoring_sql.SCORES_AFTER_ROLLBACK,
    devices.vibration_wear_trend: devices_sql.VIBRATION_TRENDS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_rows_equal(query(spark, data_dir), expected)
