"""DuckDB reference SQL for the exact queries in :mod:`cellarscope.plans.maintenance`."""

from cellarscope.plans.shared_sql import (
    LATEST_REVISIONS_CTE,
    IQR_CTE,
    assignment_cte,
    format_per_feature,
    scaled_cte,
    styles,
    valid_rows_cte,
)
from cellarscope.schema import FIELDS

EXPORTED_SAMPLES = f"""
WITH {valid_rows_cte()}, {IQR_CTE}, {styles(2)}, {assignment_cte()}, {scaled_cte("assigned")}
SELECT sample_id, winery_id, quality, cluster, {format_per_feature("#")} FROM scaled_assigned
"""

MERGED_SAMPLES = f"""
WITH {LATEST_REVISIONS_CTE}
SELECT sample_id, revision, winery_id, tested_at, {format_per_feature("#", FIELDS)} FROM newest
UNION ALL
SELECT sample_id, 0, winery_id, tested_at, {format_per_feature("#", FIELDS)}
FROM lab_samples ANTI JOIN newest USING (sample_id)
"""

ASSIGNMENT_CHANGES = f"""
WITH {valid_rows_cte()}, {styles(2)}, {LATEST_REVISIONS_CTE},
{assignment_cte("used", name="before")}, {assignment_cte("newest", name="after")}
SELECT sample_id, before.cluster AS old_cluster, after.cluster AS new_cluster,
       CASE WHEN old_cluster IS NULL THEN if(new_cluster IS NULL, 'skipped', 'inserted')
            WHEN new_cluster IS NULL THEN 'deleted'
            ELSE if(old_cluster = new_cluster, 'kept', 'moved') END AS change_kind
FROM after LEFT JOIN before USING (sample_id)
"""
