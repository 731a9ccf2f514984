"""DuckDB reference queries for `evaluation`."""

from gaugewell.queries.common_sql import IS_SCORABLE, METRICS, NOW, WINDOW_KEY

_LABELLED = """(
    SELECT *, (risk_max_5m > 0.7)::INT AS label, window_end::DATE::VARCHAR AS day
    FROM device_anomalies WHERE risk_max_5m IS NOT NULL
)"""
_BY_PERIOD = f"""(
    FROM (SELECT day AS period FROM {_LABELLED} UNION SELECT 'all')
    LEFT JOIN {_LABELLED} ON period IN (day, 'all')
)"""

CONFUSION_MATRIX = f"""
SELECT period,
       count() FILTER (label = 1 AND is_anomaly = 1) AS tp,
       count() FILTER (label < is_anomaly) AS fp,
       count() FILTER (label = 0 AND is_anomaly = 0) AS tn,
       count() FILTER (label > is_anomaly) AS fn,
       coalesce(mean((label = is_anomaly)::INT), 0) AS accuracy,
       coalesce(mean(label) FILTER (is_anomaly = 1), 0) AS "precision",
       coalesce(mean(is_anomaly) FILTER (label = 1), 0) AS recall
FROM {_BY_PERIOD} GROUP BY period
"""

# Compute AUC from the Mann-Whitney U statistic, using average ranks for ties.
ROC_AUCS = f"""
SELECT period, count() FILTER (label = 1) AS positives, count() FILTER (label = 0) AS negatives,
       (sum(place * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
FROM (
    SELECT *, (rank() OVER by_score + count() OVER by_score) / 2 AS place
    FROM {_BY_PERIOD} WINDOW by_score AS (PARTITION BY period ORDER BY anomaly_score)
) GROUP BY period
"""

THRESHOLD_CURVE = f"""
SELECT DISTINCT anomaly_score AS threshold,
       (sum(label) OVER flagged)::BIGINT AS tp, (sum(1 - label) OVER flagged)::BIGINT AS fp,
       mean(label) OVER flagged AS "precision",
       tp / greatest(sum(label) OVER (), 1) AS recall,
       fp / greatest(sum(1 - label) OVER (), 1) AS false_positive_rate
FROM {_LABELLED} WINDOW flagged AS (ORDER BY anomaly_score DESC)
"""

CALIBRATION = f"""
SELECT least(floor(anomaly_score * 10), 9)::INT AS score_bin, count() AS windows,
       mean(anomaly_score) AS mean_score, mean(label) AS positive_rate,
       mean((anomaly_score - label) ** 2) AS brier
FROM {_LABELLED} GROUP BY ALL
"""

COVERAGE = f"""
WITH gold AS (
    SELECT *, {IS_SCORABLE} AS scorable FROM device_metrics
), states AS (
    SELECT window_end, if(scorable, 'pending', 'unscorable') AS state
    FROM gold ANTI JOIN device_anomalies USING ({WINDOW_KEY})
    UNION ALL SELECT window_end, 'scored' FROM gold SEMI JOIN device_anomalies USING ({WINDOW_KEY})
    UNION ALL
    SELECT window_end, 'orphaned' FROM device_anomalies ANTI JOIN gold USING ({WINDOW_KEY})
)
SELECT window_end::DATE AS window_date, count() FILTER (state = 'scored') AS scored,
       count() FILTER (state = 'pending') AS pending,
       count() FILTER (state = 'unscorable') AS unscorable,
       count() FILTER (state = 'orphaned') AS orphaned
FROM states GROUP BY ALL
"""

DRIFT = f"""
WITH observed AS (
    SELECT metric, value, window_end >= {NOW} - INTERVAL 24 HOURS AS recent
    FROM device_metrics UNPIVOT (value FOR metric IN ({METRICS}))
    WHERE isfinite(value) AND window_end >= {NOW} - INTERVAL 168 HOURS
), gaps AS (
    SELECT *, abs(sum(recent) OVER so_far / nullif(sum(recent) OVER whole, 0)
                - sum(NOT recent) OVER so_far / nullif(sum(NOT recent) OVER whole, 0)) AS gap
    FROM observed
    WINDOW whole AS (PARTITION BY metric), so_far AS (PARTITION BY metric ORDER BY value)
)
SELECT metric,
       count() FILTER (NOT recent) AS baseline_count, count() FILTER (recent) AS recent_count,
       mean(value) FILTER (NOT recent) AS baseline_mean, mean(value) FILTER (recent) AS recent_mean,
       max(gap) AS ks_distance
FROM (SELECT unnest(split('{METRICS}', ', ')) AS metric) LEFT JOIN gaps USING (metric) GROUP BY ALL
"""
