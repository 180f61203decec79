"""DuckDB SQL equivalents of the exact queries in :mod:`cellarscope.plans.views`."""

from cellarscope.plans.shared_sql import (
    IQR_CTE,
    assignment_cte,
    band,
    scaled_cte,
    styles,
    valid_rows_cte,
)

RAW_FEATURE_POINTS = f"""
WITH {valid_rows_cte()}, {IQR_CTE}, {styles(2)}, {scaled_cte("used")}, {scaled_cte("styles")},
{assignment_cte("scaled_used", "scaled_styles")}
SELECT sample_id, volatile_acidity AS x, volatile_acidity AS y, free_sulfur_dioxide AS z,
       quality, cluster, {band(2)} AS band
FROM lab_samples JOIN (SELECT sample_id, cluster FROM assigned) USING (sample_id)
"""

CLUSTER_ATTRIBUTES = f"""
WITH {valid_rows_cte()}, {styles()}, {assignment_cte()}
SELECT sample_id, cluster, style, red, green, blue,
       count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM assigned JOIN styles USING (cluster) LEFT JOIN center_colors USING (center_id)
"""

CLUSTER_EXTREMES = f"""
WITH {valid_rows_cte()}, {styles()}, {assignment_cte()}
SELECT cluster, kind, row_number() OVER (
           PARTITION BY cluster, kind ORDER BY direction * sq_distance, sample_id)::INT AS rank_no,
       sample_id, quality, sq_distance
FROM assigned, (VALUES ('nearest', 1), ('farthest', -1)) kinds(kind, direction)
QUALIFY rank_no <= 10
"""
