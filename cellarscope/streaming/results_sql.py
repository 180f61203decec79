"""DuckDB reference SQL for the final results of the exact streaming queries over the full feed."""

from cellarscope.plans.shared_sql import (
    CONFUSION_COUNTS,
    DISTINCT_MESSAGES_CTE,
    LATEST_REVISIONS_CTE,
    IQR_CTE,
    TYPED_LINES_CTE,
    assignment_cte,
    scaled_cte,
    styles,
    valid_rows_cte,
)

SAMPLES_PER_LATEST_GRADE = f"WITH {LATEST_REVISIONS_CTE} SELECT quality, count(*) AS n FROM newest GROUP BY ALL"

ROWS_BY_FILE_AND_CLUSTER = f"""
WITH {TYPED_LINES_CTE}, {styles(2)}, {assignment_cte("typed")}
SELECT file_id, cluster, count(*) AS n FROM assigned GROUP BY ALL
"""

SCORED_MESSAGES = f"""
WITH {valid_rows_cte()}, {IQR_CTE}, {styles(2)}, {DISTINCT_MESSAGES_CTE}, {scaled_cte("messages")}, {scaled_cte("styles")},
{assignment_cte("scaled_messages", "scaled_styles")}
SELECT message_id, sample_id, cluster, sq_distance FROM assigned
"""

WEEKLY_CONFUSION = f"""
WITH {DISTINCT_MESSAGES_CTE}, {valid_rows_cte("messages")}, {styles(2)}, {assignment_cte()}
SELECT date_trunc('week', tested_at)::DATE AS week_start, {CONFUSION_COUNTS}
FROM assigned WHERE tested_at IS NOT NULL AND isfinite(quality) GROUP BY ALL
"""

MONTHLY_DRIFT = f"""
WITH {valid_rows_cte()}, {styles()}, {DISTINCT_MESSAGES_CTE}, {assignment_cte()}, {assignment_cte("messages", name="arrived")},
base AS (
    SELECT cluster, count(*) / sum(count(*)) OVER () AS base_share,
           avg(sq_distance) AS base_mean_sq_distance
    FROM assigned GROUP BY cluster),
months AS (
    SELECT date_trunc('month', tested_at)::DATE AS month_start, cluster, count(*) AS n,
           avg(sq_distance) AS mean_sq_distance
    FROM arrived WHERE tested_at IS NOT NULL AND cluster IS NOT NULL GROUP BY ALL)
SELECT month_start, cluster, n, n / sum(n) OVER (PARTITION BY month_start) AS share,
       mean_sq_distance, coalesce(base_share, 0) AS base_share, base_mean_sq_distance
FROM months LEFT JOIN base USING (cluster)
"""
