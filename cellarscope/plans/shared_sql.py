"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The queries run against views named after the lab tables. They use naive implementations, such as
full sorts and all-pairs comparisons, and share no logic with the Spark code they validate.
"""

from collections.abc import Sequence

from cellarscope.schema import FIELDS, SELECTED_FEATURES


def format_per_feature(
    template: str, features: Sequence[str] = SELECTED_FEATURES, between: str = ", "
) -> str:
    """Substitute each feature name for ``#`` in the template and join with ``between``."""
    return between.join(template.replace("#", name) for name in features)


def all_finite_sql(
    features: Sequence[str] = SELECTED_FEATURES, prefix: str = ""
) -> str:
    """Build a predicate that is true when all features are finite."""
    return f"coalesce({format_per_feature(f'isfinite({prefix}#)', features, ' AND ')}, false)"


def valid_rows_cte(
    source: str = "lab_samples", features: Sequence[str] = SELECTED_FEATURES
) -> str:
    """Build the ``used`` CTE, which keeps rows with finite features and casts those to double."""
    cast_columns = format_per_feature("#::DOUBLE AS #", features)
    return f"used AS (SELECT * REPLACE ({cast_columns}) FROM {source} WHERE {all_finite_sql(features)})"


def unpivot_cte(source: str, features: Sequence[str] = SELECTED_FEATURES) -> str:
    """Build the ``readings`` CTE, which unpivots to ``place`` (0-based), ``feature`` and ``x``."""
    return f"""readings AS (
    SELECT *, unnest(range({len(features)}))::INT AS place,
           unnest([{format_per_feature("'#'", features)}]) AS feature,
           unnest([{format_per_feature("#::DOUBLE", features)}]) AS x
    FROM {source})"""


def quartile_sql(column: str, quartile: int) -> str:
    """Build a nearest-rank aggregate for the value at ascending rank ceil(n * quartile / 4)."""
    return f"list({column} ORDER BY {column})[(count(*) * {quartile} + 3) // 4]"


IQR_TEMPLATE = f"{quartile_sql('#', 3)} - {quartile_sql('#', 1)}"
IQR_CTE = f"ranges AS (SELECT {format_per_feature(f'{IQR_TEMPLATE} AS #')} FROM used)"


def scaled_cte(source: str) -> str:
    """Build the ``scaled_<source>`` CTE, which divides each feature by its IQR in ``ranges``."""
    scaled_columns = format_per_feature(
        "CASE WHEN r.# = 0 THEN 0 * s.# ELSE s.# / r.# END AS #"
    )
    return f"scaled_{source} AS (SELECT s.* REPLACE ({scaled_columns}) FROM {source} s, ranges r)"


def styles(k: int | None = None) -> str:
    """Build the ``styles`` CTE: the first k given centers (default all), with ``cluster`` IDs."""
    return f"""styles AS (
    SELECT (row_number() OVER (ORDER BY center_id) - 1)::INT AS cluster, *
    FROM given_centers ORDER BY center_id LIMIT {k or "ALL"})"""


def distance(
    left_alias: str, right_alias: str, features: Sequence[str] = SELECTED_FEATURES
) -> str:
    """Build an expression for the squared Euclidean distance between two aliased rows."""
    diff = f"({left_alias}.#::DOUBLE - {right_alias}.#)"
    return format_per_feature(f"{diff} * {diff}", features, " + ")


def assignment_cte(
    source: str = "used",
    centers: str = "styles",
    features: Sequence[str] = SELECTED_FEATURES,
    name: str = "assigned",
) -> str:
    """Build a CTE adding the nearest ``cluster`` and ``sq_distance``, both null for invalid rows."""
    return f"""{name} AS MATERIALIZED (
    SELECT * EXCLUDE (best), best.cluster, best.sq_distance FROM (
        SELECT s.*, (
            SELECT min({{'sq_distance': {distance("s", "c", features)}, 'cluster': c.cluster}})
            FROM {centers} c WHERE {all_finite_sql(features, "s.")}) AS best
        FROM {source} s))"""


def silhouettes(source: str, part: str = "0", name: str = "scored") -> str:
    """Build a CTE adding ``neighbor_cluster`` and ``silhouette``, computed per ``part`` group."""
    return f"""{name} AS (
    WITH members AS (SELECT *, {part} AS part FROM {source}),
    clusters AS (
        SELECT part, cluster, count(*) AS size, {format_per_feature("avg(#) AS #")},
               {format_per_feature("var_pop(#)", between=" + ")} AS spread
        FROM members GROUP BY ALL),
    reaches AS (
        SELECT m.part, m.sample_id, c.cluster, c.size, c.cluster = m.cluster AS own,
               {distance("m", "c")} + c.spread AS reach
        FROM members m JOIN clusters c ON m.part IS NOT DISTINCT FROM c.part),
    sides AS (
        SELECT part, sample_id,
               max(reach * size / (size - 1)) FILTER (own AND size > 1) AS a,
               min(reach) FILTER (NOT own) AS b,
               first(cluster ORDER BY reach, cluster) FILTER (NOT own) AS neighbor_cluster
        FROM reaches GROUP BY ALL)
    SELECT m.*, neighbor_cluster,
           CASE WHEN a <> b THEN (b - a) / greatest(a, b) WHEN b IS NOT NULL THEN 0 END
               AS silhouette
    FROM members m
    JOIN sides s ON m.sample_id = s.sample_id AND m.part IS NOT DISTINCT FROM s.part)"""


_GRADE_INDEX_EXPR = "CASE WHEN trunc(q - 3) BETWEEN 0 AND 10 THEN trunc(q - 3)::INT END"
_BAND_EXPRS = {
    2: "CASE WHEN q <= 5 THEN 0 ELSE 1 END",
    3: "CASE WHEN q <= 4 THEN 0 WHEN q <= 5 THEN 1 ELSE 2 END",
    4: "CASE WHEN q < 5 THEN 0 WHEN q = 5 THEN 1 WHEN q <= 6 THEN 2 ELSE 3 END",
    5: "CASE WHEN q < 4 THEN 0 WHEN q = 4 THEN 1 WHEN q <= 5 THEN 2 WHEN q <= 6 THEN 3 ELSE 4 END",
    6: f"CASE WHEN q > 7 THEN 5 ELSE {_GRADE_INDEX_EXPR} END",
    7: _GRADE_INDEX_EXPR,
}


def band(scheme: int) -> str:
    """Build an expression mapping ``quality`` to its band. ``scheme`` is the number of bands."""
    return f"CASE WHEN isfinite(quality) THEN {_BAND_EXPRS[scheme].replace('q', 'quality::DOUBLE')} END"


# Explode ``used`` to one row per band scheme ``k``, dropping rows with a null ``band``.
BANDED_CTE = f"""banded AS (
    SELECT * FROM (
        SELECT *, unnest({list(_BAND_EXPRS)}) AS k, unnest([{", ".join(map(band, _BAND_EXPRS))}]) AS band
        FROM used)
    WHERE band IS NOT NULL)"""

CONFUSION_COUNTS = """
    count(*) FILTER (isfinite(quality) AND quality < 6 AND cluster = 0) AS low_in_cluster,
    count(*) FILTER (isfinite(quality) AND quality < 6 AND cluster > 0) AS low_outside_cluster,
    count(*) FILTER (isfinite(quality) AND quality >= 6 AND cluster = 0) AS high_in_cluster,
    count(*) FILTER (isfinite(quality) AND quality >= 6 AND cluster > 0) AS high_outside_cluster"""

DISTINCT_MESSAGES_CTE = "messages AS (SELECT DISTINCT * FROM lab_arrivals)"

LATEST_REVISIONS_CTE = """newest AS (
    SELECT * FROM lab_arrivals
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY revision DESC, message_id DESC) = 1
)"""

_NUMERIC_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN|Inf|-Inf"
_TYPED_FIELDS = ", ".join(
    f"CASE WHEN regexp_full_match(cells[{position}], '{_NUMERIC_PATTERN}')"
    f" THEN TRY_CAST(cells[{position}] AS FLOAT) END AS {name}"
    for position, name in enumerate(FIELDS, start=1)
)

# Parse each data line of the export files into ``file_id`` and the twelve typed fields.
TYPED_LINES_CTE = rf"""typed AS (
    SELECT file_id, {_TYPED_FIELDS} FROM (
        SELECT file_id, [
            trim(cell, '"') FOR cell IN regexp_extract_all(raw_line || ';', '("[^"]*"|[^;]*);', 1)
        ] AS cells
        FROM lab_lines
        WHERE NOT regexp_full_match(raw_line, '[ \t]*')
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) > 1))"""
