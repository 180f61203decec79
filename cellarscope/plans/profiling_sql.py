"""DuckDB reference SQL for the queries in :mod:`cellarscope.plans.profiling`."""

from cellarscope.plans.shared_sql import (
    band,
    format_per_feature,
    all_finite_sql,
    unpivot_cte,
)
from cellarscope.schema import FIELDS, MEASUREMENTS, SELECTED_FEATURES

FIRST_SAMPLES = f"SELECT sample_id, {format_per_feature('#', FIELDS)} FROM lab_samples ORDER BY 1 LIMIT 20"

SAMPLES_PER_GRADE = "SELECT quality, count(*) AS n FROM lab_samples GROUP BY ALL"

GRADE_PARTITION_SIZES = """
SELECT quality, count(*) AS n, count(*) OVER () AS n_grades,
       (sum(count(*)) OVER ())::BIGINT AS n_graded
FROM lab_samples WHERE NOT isnan(quality) GROUP BY quality
"""

GRADE_CLASSES = """
SELECT sample_id, quality,
       CASE WHEN isfinite(quality) THEN if(quality < 6, 'low', 'high') END AS side
FROM lab_samples
"""

GRADE_BANDS = f"""
SELECT sample_id, quality, {", ".join(f"{band(k)} AS band{k}" for k in range(2, 8))}
FROM lab_samples
"""

WINERY_GRADE_SHARES = """
SELECT winery_id, quality, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY winery_id) AS winery_share,
       sum(count(*)) OVER (PARTITION BY quality) / sum(count(*)) OVER () AS overall_share
FROM lab_samples GROUP BY winery_id, quality
"""

FEATURES_BY_GRADE = f"""
WITH {unpivot_cte("lab_samples", MEASUREMENTS)}
SELECT quality, feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT quality, feature, if(isfinite(x), x, NULL) AS x FROM readings)
WHERE isfinite(quality) GROUP BY ALL
"""

FEATURES_BY_GRADE_EFFECT = f"""
WITH {unpivot_cte("lab_samples", MEASUREMENTS)},
pairs AS (
    SELECT feature, x, quality::DOUBLE AS q, avg(x) OVER (PARTITION BY feature, quality) AS fitted
    FROM readings WHERE isfinite(x) AND isfinite(quality)),
effects AS (
    SELECT feature, count(x) AS n,
           CASE WHEN min(x) < max(x) AND min(q) < max(q) THEN corr(x, q) END AS correlation,
           CASE WHEN min(x) < max(x) THEN var_pop(fitted) / var_pop(x) END AS grade_share
    FROM unnest({list(MEASUREMENTS)}) listed(feature) LEFT JOIN pairs USING (feature)
    GROUP BY ALL)
SELECT *, row_number() OVER (
           ORDER BY round(grade_share, 12) DESC NULLS LAST,
                    list_position({list(MEASUREMENTS)}, feature)
       )::INT AS rank_no,
       feature IN {SELECTED_FEATURES} AS selected
FROM effects
"""

INVALID_READINGS = f"""
WITH counted AS (
    SELECT *, {format_per_feature("coalesce(NOT isfinite(#), true)::INT", MEASUREMENTS, " + ")} AS faults
    FROM lab_samples),
{unpivot_cte("counted", MEASUREMENTS)}
SELECT feature, feature IN {SELECTED_FEATURES} AS selected,
       count(sample_id) FILTER (x IS NULL) AS n_null,
       count(*) FILTER (isnan(x)) AS n_nan,
       count(*) FILTER (isinf(x)) AS n_infinite,
       count(*) FILTER (faults = 1 AND NOT {all_finite_sql(["x"])}) AS n_sole,
       count(sample_id) AS n_rows,
       count(*) FILTER ({all_finite_sql()}) AS n_usable_selected,
       count(*) FILTER (faults = 0) AS n_usable_all
FROM unnest({list(MEASUREMENTS)}) listed(feature) LEFT JOIN readings USING (feature)
GROUP BY feature
"""
