"""Connected components by iterative graph contraction.

Each pass merges every node into the neighbour with the lowest pseudo-random priority, which shrinks
any graph, including paths, by a constant factor (Łącki, Mirrokni and Włodarczyk, "Connected
Components at Scale via Local Contractions", 2018). Neighbours are aggregated without building
adjacency lists, so high-degree nodes do not become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from stemhouse.operators.joins import lookup_join
from stemhouse.storage.scratch import Scratch

# With fixed priorities a star graph contracts in two passes; reseeding only halves it per pass.
PASSES_PER_SEED = 3


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by a representative node.

    `edges` must have two non-null columns of the same type. Contraction runs until no edges remain.
    """
    remaining = scratch.hold(_distinct_links(edges.toDF("a", "b")))
    mappings: list[DataFrame] = []
    while remaining.count:
        seed = len(mappings) // PASSES_PER_SEED
        mapping = scratch.hold(_merge_neighbours(remaining.rows, seed)).as_join_side()
        remaining = scratch.hold(
            _distinct_links(
                _apply_labels(_apply_labels(remaining.rows, "a", mapping), "b", mapping)
            )
        )
        mappings.append(mapping)

    labels = mappings.pop() if mappings else remaining.rows.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _apply_labels(mapping, "component", labels)
    return scratch.hold(labels).as_join_side() if mappings else labels


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` of each node in `node_col`. An isolated node is its own component."""
    return _apply_labels(
        df.withColumn("component", col(node_col)), "component", components
    )


def _distinct_links(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranks = (
        struct(xxhash64(name, lit(seed)), col(name).alias("node")) for name in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranks).alias("to")
    )
    return candidates.groupBy("node").agg(F.min("to")["node"].alias("component"))


def _apply_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(
        df, labels.withColumnRenamed("component", "_label"), {column: "node"}
    )
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
