"""DuckDB reference SQL for the exact queries in :mod:`cellarscope.plans.projection`."""

from cellarscope.plans.shared_sql import unpivot_cte, valid_rows_cte
from cellarscope.schema import MEASUREMENTS

COVARIANCES = f"""
WITH {valid_rows_cte(features=MEASUREMENTS)}, {unpivot_cte("used", MEASUREMENTS)},
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.x, b.x AS y
    FROM readings a JOIN readings b USING (sample_id)),
listed AS (
    FROM unnest({list(MEASUREMENTS)}) a(feature_a), unnest({list(MEASUREMENTS)}) b(feature_b))
SELECT feature_a, feature_b, count(x) AS n, covar_samp(x, y) AS covariance,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM listed LEFT JOIN pairs USING (feature_a, feature_b) GROUP BY ALL
"""
