"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` to its ``root``, the smallest vertex in its connected component.

    ``edges`` has two vertex columns. Roots themselves have no output row; see ``with_root``.

    Each vertex takes its smallest neighbour as its parent, the resulting trees are flattened by
    pointer doubling, and the contracted graph is solved recursively. Both the flattening and the
    recursion take a logarithmic number of steps, even for a long chain.
    """
    src, dst = edges.columns
    canonical_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("vertex"), F.least(src, dst).alias("root")
    )
    canonical_edges = materialize(canonical_edges.distinct())
    if canonical_edges.isEmpty():
        return canonical_edges
    trees = _compress_paths(
        materialize(canonical_edges.groupBy("vertex").agg(F.min("root").alias("root")))
    )
    contracted_edges = with_root(
        with_root(canonical_edges, trees, "vertex", "vertex"), trees, "root", "root"
    )
    merged_roots = component_roots(contracted_edges)
    if merged_roots.isEmpty():
        return trees
    return materialize(
        merged_roots.unionByName(with_root(trees, merged_roots, "root", "root"))
    )


def with_root(
    df: DataFrame, roots: DataFrame, vertex_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``vertex_col``, defaulting to the vertex itself."""
    root_lookup = roots.select(
        F.col("vertex").alias(vertex_col), F.col("root").alias("known_root")
    )
    joined = df.join(root_lookup, vertex_col, "left")
    return joined.withColumn(output_col, F.coalesce("known_root", vertex_col)).drop(
        "known_root"
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        grandparents = with_root(parents, parents, "root", "next")
        if grandparents.filter(F.col("next") != F.col("root")).count() == 0:
            return parents
        parents = materialize(
            grandparents.select("vertex", F.col("next").alias("root"))
        )
