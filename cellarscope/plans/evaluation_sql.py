"""DuckDB reference SQL for the exact queries in :mod:`cellarscope.plans.evaluation`."""

from cellarscope.plans.shared_sql import (
    BANDED_CTE,
    CONFUSION_COUNTS,
    IQR_CTE,
    assignment_cte,
    distance,
    scaled_cte,
    silhouettes,
    styles,
    valid_rows_cte,
)

SCALED_AND_RAW_SILHOUETTE = f"""
WITH {valid_rows_cte()}, {IQR_CTE}, {styles(2)}, {scaled_cte("used")}, {scaled_cte("styles")},
{assignment_cte("scaled_used", "scaled_styles")},
unscaled AS (SELECT used.*, cluster FROM used JOIN assigned USING (sample_id)),
{silhouettes("assigned")}, {silhouettes("unscaled", name="scored_raw")}
SELECT (SELECT count(*) FROM used) AS n,
       (SELECT avg(silhouette) FROM scored) AS silhouette_scaled,
       (SELECT avg(silhouette) FROM scored_raw) AS silhouette_raw
"""

SAMPLE_SILHOUETTES = f"""
WITH {valid_rows_cte()}, {styles()}, {assignment_cte()}, {silhouettes("assigned")}
SELECT sample_id, cluster, neighbor_cluster, silhouette FROM scored
"""

BAND_SILHOUETTES = f"""
WITH {valid_rows_cte()}, {BANDED_CTE}, labelled AS (SELECT *, band AS cluster FROM banded),
{silhouettes("labelled", part="k")}
SELECT k, band, count(*) AS n, avg(silhouette) AS silhouette FROM scored GROUP BY ALL
"""

GRADE_BY_CLUSTER = f"""
WITH {valid_rows_cte()}, {styles(2)}, {assignment_cte()},
points AS (
    SELECT sample_id, unnest(['grade', 'cluster']) AS axis,
           unnest([quality::DOUBLE, cluster::DOUBLE]) AS x
    FROM assigned WHERE isfinite(quality)),
spans AS (
    SELECT axis, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM points GROUP BY axis),
edges AS (SELECT axis, i::INT AS bin, lo + i * ((hi - lo) / 10) AS edge FROM spans, range(10) t(i)),
binned AS (
    SELECT max(bin) FILTER (axis = 'grade') AS grade_bin,
           max(bin) FILTER (axis = 'cluster') AS cluster_bin
    FROM points JOIN edges USING (axis) WHERE edge <= x GROUP BY sample_id)
SELECT g.bin AS grade_bin, c.bin AS cluster_bin, g.edge AS grade_from, c.edge AS cluster_from,
       (SELECT count(*) FROM binned b WHERE b.grade_bin = g.bin AND b.cluster_bin = c.bin) AS n
FROM edges g, edges c WHERE g.axis = 'grade' AND c.axis = 'cluster'
"""

CONFUSION = f"WITH {valid_rows_cte()}, {styles(2)}, {assignment_cte()} SELECT {CONFUSION_COUNTS} FROM assigned"

BAND_AGREEMENT = f"""
WITH {valid_rows_cte()}, {styles(7)}, {BANDED_CTE},
labelled AS (
    SELECT k, sample_id, band, first(c.cluster ORDER BY {distance("s", "c")}, c.cluster) AS cluster
    FROM banded s JOIN styles c ON c.cluster < s.k GROUP BY ALL),
peers AS (
    SELECT k, cluster, count(*) OVER (PARTITION BY k, cluster, band) AS in_cell,
           count(*) OVER (PARTITION BY k, cluster) AS in_cluster,
           count(*) OVER (PARTITION BY k, band) AS in_band
    FROM labelled),
pairs AS (
    SELECT k, count(*) AS n, sum(in_cell - 1) / 2 AS together, sum(in_cluster - 1) / 2 AS clustered,
           sum(in_band - 1) / 2 AS banded, clustered * banded / (n * (n - 1) / 2) AS expected
    FROM peers GROUP BY k),
majorities AS (
    SELECT k, sum(largest) AS majority
    FROM (SELECT k, max(in_cell) AS largest FROM peers GROUP BY k, cluster) GROUP BY k)
SELECT k::INT AS k, coalesce(p.n, 0) AS n, if(p.n > 1, majority / p.n, NULL) AS purity,
       CASE WHEN p.n < 2 THEN NULL WHEN together = clustered AND together = banded THEN 1
            ELSE (together - expected) / ((clustered + banded) / 2 - expected) END AS adjusted_rand
FROM range(2, 8) t(k) LEFT JOIN pairs p USING (k) LEFT JOIN majorities USING (k)
"""

WINERY_SCORES = f"""
WITH {valid_rows_cte()}, {styles(2)}, {assignment_cte()}, {silhouettes("assigned", part="winery_id")}
SELECT winery_id, count(*) AS n, avg(silhouette) AS silhouette, {CONFUSION_COUNTS}
FROM scored GROUP BY winery_id
"""
