"""Near-duplicate detection by cosine similarity, with candidates from an inverted multi-index.

1. Deduplicate identical (label, embedding) rows into one weighted node.
2. Fit the index on a bounded sample. Calibrate the probe slack to the target recall using
   ground-truth pairs, found by brute force between sampled queries and all rows.
3. Probe each node's nearest cells. A pair is compared at most once, in the higher-numbered of its
   two home cells.
4. Verify cosine similarity per cell. Oversized cells are split into tiles, and each tile emits link
   counts and a spanning forest rather than all matching pairs.
5. Nodes within half the threshold angle of an oversized cell's centroid form its *core*. All core
   nodes link to each other, so those links are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from logging import getLogger

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from stemhouse.llm.batches import label_local_components, expand_counts
from stemhouse.llm.columns import bounded_sample
from stemhouse.llm.groups import assign_component_ids
from stemhouse.llm.multi_index import ROWS_PER_BATCH, MultiIndex
from stemhouse.operators.shape import empty_dataframe
from stemhouse.session import register_module_by_value
from stemhouse.storage.scratch import Materialized, Scratch

log = getLogger(__name__)
register_module_by_value(__name__)

# Target number of rows per cell for the most frequent label.
ROWS_PER_CELL = 32
SAMPLES_PER_CENTROID = 8
# Candidate slack values. The last exceeds any squared distance within the index.
SLACKS = np.r_[0, np.geomspace(1e-4, 16, 127)]
CELL = ["label", "length", "cell"]
FINDINGS = "node long, n_links long, linked_to long"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, target recall and sizing options for the search.

    The index is fitted on at most `sample_size` vectors, of which `audit_queries` are also compared
    with all rows to measure recall. A tile compares two blocks of about `block_rows` vectors each.
    """

    threshold: float = 0.98
    recall: float = 0.999
    sample_size: int = 20_000
    audit_queries: int = 500
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must be above 0 and at most 1")


def find_near_duplicate_vectors(
    vectors: DataFrame, scratch: Scratch, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Rows with the same `label` and vector length are linked if the cosine similarity of their
    `embedding` values, in double precision, is at least the threshold. `component_id` is the
    smallest `vec_id` in the connected component, and that row is marked `kept`. Rows with a null
    label, or a vector that is null, empty, zero or not entirely finite, have no links. Duplicate
    rows link to each other, null ids are skipped when choosing `component_id`, and other columns
    are ignored.
    """
    # Identify duplicate rows by a 128-bit digest so that only the search has to shuffle vectors.
    digest = struct(
        *(xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    )
    hashed = vectors.select("vec_id", "label", "embedding", digest.alias("digest"))
    is_valid = coalesce(col("label").isNotNull() & _is_finite_nonzero(), lit(False))
    with Scratch(vectors.sparkSession) as temp_scratch:
        nodes = temp_scratch.hold(
            hashed.filter(is_valid)
            .groupBy("label", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        links = _find_links(nodes, config, temp_scratch)
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_metadata = nodes.rows.select(
            "node", "first_id", "copies", digest.alias("digest")
        )
        labeled = assign_component_ids(
            node_metadata, links.select("node", "linked_to"), temp_scratch
        )
        components = scratch.hold(labeled.join(link_counts, "node", "left"))

    n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
    valid_rows = hashed.filter(is_valid).join(components.as_join_side(), "digest")
    invalid_rows = hashed.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    return (
        valid_rows.select("vec_id", n_links, "component_id")
        .union(invalid_rows)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _is_finite_nonzero() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return is_finite & exists("embedding", lambda x: x != 0)


def _find_links(
    nodes: Materialized, config: SearchConfig, scratch: Scratch
) -> DataFrame:
    """Return `FINDINGS` rows: each node's link count and a connected node, per tile or core."""
    if not nodes.count:
        return empty_dataframe(nodes.rows.sparkSession, FINDINGS)
    index, slack = _calibrate_index(nodes, config)

    @arrow_udf("array<long>")
    def get_probe_cells(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), ROWS_PER_BATCH)
        blocks = (embeddings.slice(start, ROWS_PER_BATCH) for start in starts)
        return pa.concat_arrays(
            [_assign_probe_cells(index, slack, block) for block in blocks]
        )

    with_cells = nodes.rows.withColumns(
        {"cells": get_probe_cells("embedding"), "length": size("embedding")}
    )
    probes = (
        _with_core_flag(scratch.hold(with_cells).rows, config, scratch)
        .select("*", posexplode("cells").alias("step", "cell"))
        .withColumn("in_core", col("in_core") & (col("step") == 0))
        .drop("cells", "first_id")
    )
    in_core = col("in_core")
    oversized_cells = scratch.hold(
        probes.groupBy(CELL)
        .agg(
            ceil(count_if(~in_core) / config.block_rows).alias("blocks"),
            ceil(count_if(in_core) / config.block_rows).alias("core_blocks"),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
            F.min(when(in_core, col("node"))).alias("core_node"),
        )
        .filter((col("blocks") > 1) | (col("core_blocks") > 0))
    )
    block_defaults = {"blocks": 1, "core_blocks": 0}
    with_stats = probes.join(oversized_cells.as_join_side(), CELL, "left").fillna(
        block_defaults
    )
    core_links = with_stats.filter(in_core).selectExpr(
        "node", "core_copies - copies", "core_node"
    )
    tiles = _assign_tiles(with_stats).select(*probes.columns, "block", "other", "tile")
    tile_links = tiles.groupBy(*CELL, "tile").applyInArrow(
        lambda tile: _verify(tile, config.threshold), FINDINGS
    )
    return scratch.hold(tile_links.union(core_links)).rows


def _calibrate_index(
    nodes: Materialized, config: SearchConfig
) -> tuple[MultiIndex, float]:
    """Fit the index and find the minimum slack for target recall on true and borderline pairs."""
    sample = bounded_sample(nodes, config.sample_size, "label", "embedding").toArrow()
    unit_vectors = _normalize_vectors(sample["embedding"].combine_chunks())
    top_label_share = pc.max(
        sample["label"].value_counts().field("counts")
    ).as_py() / len(sample)
    target_centroids = math.ceil(
        math.sqrt(top_label_share * nodes.count / ROWS_PER_CELL)
    )
    n_centroids = min(
        target_centroids, math.ceil(len(unit_vectors) / SAMPLES_PER_CENTROID)
    )
    index = MultiIndex.fit(
        unit_vectors, n_centroids, resolution=2 - 2 * config.threshold
    )

    true_counts = _ground_truth_slack_counts(
        index, sample[: config.audit_queries], nodes.rows, config.threshold
    )
    slack_idx = max(
        np.searchsorted(np.cumsum(counts), config.recall * counts.sum())
        for counts in (
            true_counts,
            _borderline_slack_counts(index, unit_vectors, config.threshold),
        )
    )
    n_recalled = true_counts[: slack_idx + 1].sum()
    log.info(
        "the search reaches %d of %d links found by brute force",
        n_recalled,
        true_counts.sum(),
    )
    return index, SLACKS[slack_idx]


def _with_core_flag(
    nodes: DataFrame, config: SearchConfig, scratch: Scratch
) -> DataFrame:
    """Add `in_core`, marking nodes in their home cell's core. Only oversized cells have a core."""
    with_home = nodes.withColumn("cell", col("cells")[0])
    oversized_cells = scratch.hold(
        with_home.groupBy(CELL).count().filter(col("count") > config.block_rows)
    )
    if not oversized_cells.count:
        return nodes.withColumn("in_core", lit(False))
    centroids = scratch.hold(
        with_home.join(oversized_cells.as_join_side(), CELL)
        .select(*CELL, posexplode("embedding").alias("axis", "part"))
        .groupBy(*CELL, "axis")
        .agg(avg("part").alias("part"))
        .groupBy(CELL)
        .agg(sort_array(collect_list(struct("axis", "part")))["part"].alias("centre"))
    )

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    norm_product = sqrt(dot("embedding", "embedding") * dot("centre", "centre"))
    # The margin sends pairs within rounding error of the threshold to the exact comparison.
    cos_half_angle = math.sqrt((1 + config.threshold) / 2) + 1e-9
    in_core = try_divide(dot("embedding", "centre"), norm_product).between(
        cos_half_angle, 2
    )
    joined = with_home.join(centroids.as_join_side(), CELL, "left")
    flagged = joined.select(*nodes.columns, in_core.eqNullSafe(True).alias("in_core"))
    return scratch.hold(flagged).rows


def _assign_tiles(probes: DataFrame) -> DataFrame:
    """Hash a cell's probes into blocks and replicate each to one `tile` per `other` block.

    Core blocks have negative ids and are never paired with each other.
    """
    node_hash = xxhash64("node")
    in_core = col("in_core")
    block = when(in_core, -1 - pmod(node_hash, "core_blocks")).otherwise(
        pmod(node_hash, "blocks")
    )
    min_block = when(in_core, 0).otherwise(-col("core_blocks"))
    other_blocks = when(col("blocks") > 0, sequence(min_block, col("blocks") - 1))
    return (
        probes.withColumn("block", block)
        .withColumn("other", explode(other_blocks))
        .withColumn("tile", sort_array(array("block", "other")))
    )


def _normalize_vectors(
    embeddings: pa.Array, dimensions: int | None = None
) -> np.ndarray:
    """L2-normalize vectors, then truncate or pad to `dimensions` (default: most common length)."""
    lengths = embeddings.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    row, column = expand_counts(lengths)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), starts)[row]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row]
    unit_vectors = np.zeros((len(lengths), dimensions or np.bincount(lengths).argmax()))
    in_bounds = column < unit_vectors.shape[1]
    unit_vectors[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return unit_vectors


def _borderline_slack_counts(
    index: MultiIndex, unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return `_slack_counts` for each vector paired with a copy rotated by the threshold angle."""
    others = np.roll(unit_vectors, 1, axis=0)
    orthogonal = others - unit_vectors * (others * unit_vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    rotated = threshold * unit_vectors + math.sqrt(1 - threshold**2) * orthogonal
    counts = 0
    for rows in np.array_split(
        np.arange(len(unit_vectors)), math.ceil(len(unit_vectors) / ROWS_PER_BATCH)
    ):
        pairs = np.diag_indices(len(rows))
        counts += _slack_counts(
            index.slack_needed(unit_vectors[rows], rotated[rows], pairs)
        )
    return counts


def _ground_truth_slack_counts(
    index: MultiIndex, queries: pa.Table, nodes: DataFrame, threshold: float
) -> np.ndarray:
    """Return `_slack_counts` for the queries' links, found by brute force over all nodes."""
    audit = partial(
        _audit_recall, index=index, queries=queries.to_pydict(), threshold=threshold
    )
    totals = (
        nodes.mapInArrow(audit, "slack_no long, pairs long")
        .groupBy("slack_no")
        .sum("pairs")
    )
    counts = dict(totals.collect())
    return np.array([counts.get(slack_idx, 0) for slack_idx in range(len(SLACKS))])


def _audit_recall(
    batches: Iterator[pa.RecordBatch],
    index: MultiIndex,
    queries: dict[str, list],
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    query_vectors = _normalize_vectors(pa.array(queries["embedding"]), index.dimensions)
    counts = np.zeros(len(SLACKS), np.int64)
    for batch in batches:
        for block in pa.table(batch).to_batches(ROWS_PER_BATCH):
            unit_vectors = _normalize_vectors(block["embedding"], index.dimensions)
            labels, nodes = (block[name].to_numpy(False) for name in ("label", "node"))
            linked = query_vectors @ unit_vectors.T >= threshold
            linked &= np.array(queries["label"])[:, None] == labels
            linked &= np.array(queries["node"])[:, None] != nodes
            counts += _slack_counts(
                index.slack_needed(query_vectors, unit_vectors, np.nonzero(linked))
            )
    yield pa.record_batch(
        {"slack_no": np.flatnonzero(counts), "pairs": counts[counts > 0]}
    )


def _slack_counts(required_slack: np.ndarray) -> np.ndarray:
    """Count pairs by the smallest value in `SLACKS` that makes them candidates."""
    return np.bincount(np.searchsorted(SLACKS, required_slack), minlength=len(SLACKS))


def _assign_probe_cells(
    index: MultiIndex, slack: float, embeddings: pa.Array
) -> pa.Array:
    rows, cells = index.visit(_normalize_vectors(embeddings, index.dimensions), slack)
    at_or_above_home = cells >= cells[: len(embeddings)][rows]
    rows = rows[at_or_above_home]
    cells = cells[at_or_above_home]
    offsets = np.r_[0, np.cumsum(np.bincount(rows))]
    return pa.ListArray.from_arrays(offsets, cells[np.argsort(rows, kind="stable")])


def _verify(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare nodes whose home is this cell with every node in the tile's opposite block."""
    nodes, copies, step, block, other = (
        tile[name].to_numpy() for name in ("node", "copies", "step", "block", "other")
    )
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    home_rows = np.flatnonzero(step == 0)
    linked = unit_vectors[home_rows] @ unit_vectors.T >= threshold
    linked &= other[home_rows, None] == block
    linked &= (step > 0) | (home_rows[:, None] < np.arange(len(nodes)))

    n_links = copies[home_rows] @ linked
    n_links[home_rows] += linked @ copies
    home_idx, matched_rows = np.nonzero(linked)
    linked_to = nodes[
        label_local_components(len(nodes), home_rows[home_idx], matched_rows)
    ]
    return pa.table({"node": nodes, "n_links": n_links, "linked_to": linked_to}).filter(
        n_links > 0
    )
