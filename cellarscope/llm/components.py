"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarscope.llm.frames import with_salted_aggregate
from cellarscope.runtime import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each connected ``vertex`` to its ``root``, the minimum vertex in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the length of the
    longest path, and high-degree vertices are salted across tasks to avoid skew.

    Args:
        pairs_df: Edge list with two non-null vertex columns of any orderable type.
    """
    edges_df = checkpoint(_orient_edges(pairs_df.toDF("vertex", "root")))
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_orient_edges(_small_star(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of itself and all its neighbours."""
    symmetric_df = edges_df.union(edges_df.select("root", "vertex")).toDF(
        "center", "vertex"
    )
    stars_df = with_salted_aggregate(
        symmetric_df, "center", "vertex", "lowest", F.min, "vertex"
    )
    return stars_df.filter("vertex > center").selectExpr(
        "vertex", "least(lowest, center) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    stars_df = with_salted_aggregate(
        edges_df, "vertex", "root", "lowest", F.min, "root"
    )
    return stars_df.selectExpr(
        "explode(array(vertex, root)) AS vertex", "lowest AS root"
    )


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    oriented_df = edges_df.select(
        F.greatest("vertex", "root"), F.least("vertex", "root")
    )
    return oriented_df.toDF("vertex", "root").filter("vertex != root").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every vertex that points to a root has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, vertex, 1, root, 0) AS (vertex, has_root)"
    )
    degrees_df = endpoints_df.groupBy("vertex").agg(
        (F.max("has_root") * F.count("*")).alias("degree")
    )
    return degrees_df.filter("degree > 1").count() == 0
