"""DuckDB SQL equivalents of the `merges` queries."""

from gaugewell.queries.common_sql import (
    LATEST_UPDATES,
    MERGED_SCORES,
    WINDOW_KEY,
    hourly_rates,
)

SCORES_AFTER_MERGE = f"SELECT * FROM {MERGED_SCORES}"

LATEST_SCORES = f"""
SELECT * EXCLUDE (is_update) FROM (
    SELECT *, false AS is_update FROM device_anomalies UNION ALL SELECT *, true FROM score_updates
) QUALIFY row_number() OVER (PARTITION BY {WINDOW_KEY} ORDER BY scored_at DESC, is_update DESC) = 1
"""

HOURLY_RATES_OF_LATEST_SCORES = f"SELECT * FROM {hourly_rates(f'({LATEST_SCORES})')}"

MERGE_CONFLICTS = f"""
SELECT {WINDOW_KEY}, count() AS source_rows, count(DISTINCT fresh.scored_at) AS scoring_runs,
       count(DISTINCT fresh.is_anomaly) = 2 AS verdicts_differ,
       if(count(kept.scored_at) > 0, 'merge_fails', 'duplicate_insert') AS effect
FROM score_updates fresh LEFT JOIN device_anomalies kept USING ({WINDOW_KEY})
GROUP BY ALL HAVING count() > 1
"""

PREDICTION_CHANGES = f"""
SELECT {WINDOW_KEY},
       CASE WHEN kept.is_anomaly IS NULL AND fresh.is_anomaly = 1 THEN 'new'
            WHEN kept.is_anomaly < fresh.is_anomaly THEN 'raised'
            WHEN kept.is_anomaly > fresh.is_anomaly THEN 'cleared' END AS change,
       kept.anomaly_score AS old_score, fresh.anomaly_score AS new_score, fresh.scored_at
FROM {LATEST_UPDATES} fresh LEFT JOIN device_anomalies kept USING ({WINDOW_KEY})
WHERE change IS NOT NULL
"""
