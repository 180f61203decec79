"""DuckDB reference SQL for the queries in :mod:`cellarscope.plans.ingest`."""

from cellarscope.plans.shared_sql import TYPED_LINES_CTE, all_finite_sql
from cellarscope.schema import MEASUREMENTS

TYPED_ROWS = f"WITH {TYPED_LINES_CTE} SELECT * FROM typed"

LINES_PER_GRADE = (
    f"WITH {TYPED_LINES_CTE} SELECT quality, count(*) AS n FROM typed GROUP BY ALL"
)

FILE_INGEST_COUNTS = f"""
WITH {TYPED_LINES_CTE}, checked AS (SELECT *, {all_finite_sql(MEASUREMENTS)} AS accepted FROM typed)
SELECT file_id, count(accepted) AS n_lines,
       count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_quarantined,
       count(*) FILTER (accepted AND NOT {all_finite_sql(["quality"])}) AS n_ungraded
FROM (SELECT DISTINCT file_id FROM lab_lines) LEFT JOIN checked USING (file_id)
GROUP BY ALL
"""
