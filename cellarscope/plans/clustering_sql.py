"""DuckDB reference SQL for the exact queries in :mod:`cellarscope.plans.clustering`."""

from cellarscope.plans.shared_sql import assignment_cte, styles
from cellarscope.schema import MEASUREMENTS

NEAREST_STYLES = f"""
WITH {styles()}, {assignment_cte("lab_samples", features=MEASUREMENTS)}
SELECT sample_id, cluster, center_id, sq_distance FROM assigned LEFT JOIN styles USING (cluster)
"""
