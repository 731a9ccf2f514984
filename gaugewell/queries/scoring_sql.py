"""DuckDB SQL equivalents of the `scoring` queries, using a recursive CTE to traverse the trees."""

from gaugewell.queries.common_sql import (
    CLEAN_READINGS,
    FEATURES,
    IS_SCORABLE,
    METRICS,
    NOW,
    TRAINING_ROWS,
    WINDOW_KEY,
    closed_windows,
)

_IS_CHAMPION = "list_contains(aliases, 'champion')"


def _score_windows(windows: str, version_filter: str = _IS_CHAMPION) -> str:
    """Build SQL for scores and feature contributions per scorable window and selected version."""
    return f"""(
        WITH RECURSIVE scorable AS MATERIALIZED (
            FROM {windows} WHERE {IS_SCORABLE}
        ), nodes AS (
            SELECT model_nodes.*, weight_1 / (weight_0 + weight_1) AS value
            FROM model_nodes JOIN model_versions USING (version_id)
            WHERE model_name = 'anomaly_prod' AND {version_filter}
        ), steps AS (
            SELECT {WINDOW_KEY}, [{FEATURES}] AS features, -1 AS credited, value AS credit, nodes.*
            FROM scorable, nodes WHERE node_no = 0
            UNION ALL
            SELECT {WINDOW_KEY}, features, here.feature_no, nodes.value - here.value, nodes.*
            FROM steps here JOIN nodes
              ON nodes.version_id = here.version_id AND nodes.tree_no = here.tree_no
             AND nodes.node_no = if(features[here.feature_no + 1] <= here.threshold,
                                    here.left_no, here.right_no)
        ), totals AS (
            SELECT {WINDOW_KEY}, version_id, count() FILTER (node_no = 0) AS trees,
                   mean(value) FILTER (left_no = -1) AS anomaly_score,
                   mean(value) FILTER (node_no = 0) AS base_score,
                   sum(if(credited = 0, credit, 0)) / trees AS from_temp_avg,
                   sum(if(credited = 1, credit, 0)) / trees AS from_temp_std,
                   sum(if(credited = 2, credit, 0)) / trees AS from_vib_avg,
                   sum(if(credited = 3, credit, 0)) / trees AS from_pressure_avg
            FROM steps GROUP BY {WINDOW_KEY}, version_id
        )
        SELECT *, (anomaly_score > 0.5)::INT AS is_anomaly
        FROM scorable JOIN totals USING ({WINDOW_KEY})
    )"""


PROMOTIONS = f"""
SELECT model_name, count() AS versions, max(model_version::BIGINT) AS champion_version,
       last(version_id ORDER BY model_version::BIGINT) AS champion_version_id,
       max(model_version::BIGINT) FILTER ({_IS_CHAMPION}) AS previous_version,
       previous_version IS DISTINCT FROM champion_version AS moved
FROM model_versions GROUP BY model_name
"""

CHAMPION_SCORES = f"""
SELECT {WINDOW_KEY}, {METRICS}, is_anomaly, anomaly_score FROM {_score_windows("device_metrics")}
"""

NEW_SCORES = f"""
SELECT *, {NOW} AS scored_at
FROM ({CHAMPION_SCORES}) ANTI JOIN device_anomalies USING ({WINDOW_KEY})
"""

CONTRIBUTIONS = f"""
SELECT {WINDOW_KEY}, anomaly_score, base_score, COLUMNS('^from_')
FROM {_score_windows("device_metrics")} WHERE is_anomaly = 1
"""

MODEL_ALERTS = f"""
SELECT {WINDOW_KEY}, {METRICS}, anomaly_score
FROM {_score_windows(closed_windows(CLEAN_READINGS))} WHERE is_anomaly = 1
"""

_FALLBACK_VERSION = f"""(
    SELECT max(model_version::BIGINT) FROM model_versions SEMI JOIN model_nodes USING (version_id)
    WHERE model_name = 'anomaly_prod' AND model_version::BIGINT < (
        SELECT model_version::BIGINT FROM model_versions
        WHERE model_name = 'anomaly_prod' AND {_IS_CHAMPION})
)"""
_IS_SUSPECT = f"scored_at >= {NOW} - INTERVAL 12 HOURS"
_SUSPECT_SCORES = f"""(
    SELECT {WINDOW_KEY}, {METRICS}, is_anomaly AS old_is_anomaly, anomaly_score AS old_score
    FROM device_anomalies WHERE {_IS_SUSPECT}
)"""

SCORES_AFTER_ROLLBACK = f"""
SELECT {WINDOW_KEY}, is_anomaly, anomaly_score, {NOW} AS scored_at, {_FALLBACK_VERSION} AS model_version,
       old_is_anomaly, old_score
FROM {_score_windows(_SUSPECT_SCORES, f"model_version::BIGINT = {_FALLBACK_VERSION}")}
UNION ALL BY NAME SELECT * EXCLUDE ({METRICS}) FROM device_anomalies WHERE NOT {_IS_SUSPECT}
"""

VERSION_COMPARISON = f"""
WITH saved AS (
    SELECT version_id, model_version::BIGINT AS model_version, {_IS_CHAMPION} AS is_champion
    FROM model_versions SEMI JOIN model_nodes USING (version_id) WHERE model_name = 'anomaly_prod'
), verdicts AS (
    SELECT version_id, label, is_anomaly, anomaly_score,
           max(is_anomaly) FILTER (is_champion) OVER (PARTITION BY {WINDOW_KEY}) AS champions
    FROM {_score_windows(TRAINING_ROWS, "true")} JOIN saved USING (version_id)
)
SELECT model_version, is_champion,
       count() FILTER (label = 1 AND is_anomaly = 1) AS tp,
       count() FILTER (label < is_anomaly) AS fp,
       count() FILTER (label = 0 AND is_anomaly = 0) AS tn,
       count() FILTER (label > is_anomaly) AS fn,
       mean(anomaly_score) AS mean_score,
       if((SELECT bool_or(is_champion) FROM saved), count() FILTER (is_anomaly <> champions), NULL)
           AS disagreements
FROM saved LEFT JOIN verdicts USING (version_id) GROUP BY model_version, is_champion
"""
