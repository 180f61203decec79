"""DuckDB reference SQL for the exact queries in :mod:`cellarscope.plans.preparation`."""

from cellarscope.plans.shared_sql import (
    IQR_TEMPLATE,
    IQR_CTE,
    format_per_feature,
    quartile_sql,
    unpivot_cte,
    scaled_cte,
    valid_rows_cte,
)
from cellarscope.schema import MEASUREMENTS

VECTOR_ELEMENTS = f"""
WITH {valid_rows_cte()}, {unpivot_cte("used")}
SELECT sample_id, place AS position_no, feature, x AS feature_value FROM readings
"""

EXACT_QUARTILES = f"""
WITH {valid_rows_cte(features=MEASUREMENTS)}, {unpivot_cte("used", MEASUREMENTS)}
SELECT feature, count(*) AS n, {quartile_sql("x", 1)} AS q1, {quartile_sql("x", 2)} AS median,
       {quartile_sql("x", 3)} AS q3, q3 - q1 AS iqr
FROM readings GROUP BY feature
"""

SCALED_FEATURES = f"""
WITH {valid_rows_cte()}, {IQR_CTE}, {scaled_cte("used")} SELECT sample_id, {format_per_feature("#")} FROM scaled_used
"""

CENTERED_FEATURES = f"WITH {valid_rows_cte()} SELECT sample_id, {format_per_feature('# - avg(#) OVER () AS #')} FROM used"

FEATURES_SCALED_BY_WINERY = f"""
WITH {valid_rows_cte()}, ranges AS (SELECT winery_id, {format_per_feature(f"{IQR_TEMPLATE} AS #")} FROM used GROUP BY winery_id)
SELECT sample_id, s.winery_id, {format_per_feature("CASE WHEN r.# = 0 THEN 0 ELSE s.# / r.# END AS #")}
FROM used s JOIN ranges r ON s.winery_id IS NOT DISTINCT FROM r.winery_id
"""
