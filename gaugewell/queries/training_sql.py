"""DuckDB SQL equivalents of the `training` queries that don't depend on a fitted model."""

from gaugewell.queries.common_sql import LABELLED_WINDOWS, NOW, TRAINING_ROWS

WEIGHTED_TRAINING_SET = f"""
SELECT *, if(label = 1, sum(1 - label) OVER () / sum(label) OVER (), 1) AS class_weight
FROM {TRAINING_ROWS}
"""

LABEL_DISTRIBUTION = f"""
WITH counts AS (
    SELECT train_window_days, wanted AS label, (
        SELECT count() FROM {LABELLED_WINDOWS} WHERE label = wanted
        AND (train_window_days = 0 OR window_end >= {NOW} - to_hours(24 * train_window_days))
    ) AS windows
    FROM (VALUES (0), (7)) lookbacks(train_window_days), (VALUES (0), (1)) classes(wanted)
)
SELECT *, windows / nullif(sum(windows) OVER pair, 0) AS share,
       if(min(windows) OVER pair > 0, sum(windows * (1 - label)) OVER pair / windows, NULL)
           AS class_weight
FROM counts WINDOW pair AS (PARTITION BY train_window_days)
"""

THRESHOLD_SWEEP = f"""
SELECT step::INT AS threshold_pct,
       count() FILTER (risk_max_5m > step / 100) AS positives,
       count() FILTER (risk_max_5m <= step / 100) AS negatives,
       count(DISTINCT device_id) FILTER (risk_max_5m > step / 100) AS positive_devices,
       nullif(negatives, 0) / nullif(positives, 0) AS pos_weight
FROM range(0, 101, 5) steps(step) LEFT JOIN {TRAINING_ROWS} ON true GROUP BY step
"""
