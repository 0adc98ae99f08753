"""Label each group of near duplicates with its smallest member id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from stemhouse.operators.components import connected_components
from stemhouse.storage.scratch import Scratch


def assign_component_ids(
    nodes: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add `component` and `component_id` to rows that have a unique `node` and a `first_id`.

    `component` is a representative node of the row's connected component, and `component_id` is the
    component's smallest `first_id`. Only nodes with links take part in the graph computation.
    """
    members = connected_components(links, scratch)
    component_ids = scratch.hold(
        members.join(nodes.select("node", "first_id"), "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    labeled = nodes.join(
        members.join(component_ids.as_join_side(), "component"), "node", "left"
    )
    return labeled.withColumns(
        {
            "component": coalesce("component", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )
