"""Find connected components of rows without enumerating all pairs in a group."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.arrays import find_run_offsets
from tillwise.llm.batches import Batches, ColumnArrays, map_batches, rebatch_by_key
from tillwise.llm.steps import (
    salted_join,
    bitmap_prefilter,
    materialize,
    materialize_compacted,
    deterministic_uniform,
)

# Built from a tile's rows. Given a row and candidate rows, returns the candidates linked to it.
Comparison = Callable[[int, np.ndarray], np.ndarray]
Comparer = Callable[[pa.RecordBatch], Comparison]

PIVOTS = 12
_ROWS_PER_BATCH = 2048


def link_within_groups(
    members: DataFrame, comparer: Comparer, block_weight: int
) -> DataFrame:
    """Return star graphs of `id`s spanning every link, each labelled by `centre` and `lowest` id.

    `members` has `group`, `id`, `weight` and any columns that `comparer` reads. The members of a
    star are connected, and any two linked members of a group share a centre.

    A group whose weight exceeds `block_weight` is split into blocks, with a few pivots replicated
    to every block. The members connected to the pivot with the largest star form the group's core
    and are not compared with each other, so a large cluster of near-duplicates takes linear time.
    The remaining members are compared with every block.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        _count_blocks(lit(True), block_weight).alias("blocks"),
    )
    groups = materialize_compacted(group_stats.filter("size > 1"))
    is_pivot = deterministic_uniform("id") * col("size") < PIVOTS
    blocks = when(is_pivot, _index_range("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    tiles = (
        _filter_group_members(groups, members)
        .withColumn("block", explode(blocks))
        .select(*members.columns, xxhash64("group", "block").alias("tile"))
        .withColumn("in_core", lit(False))
    )
    stars = _compute_stars(tiles, comparer)
    split_groups = groups.filter("blocks > 1")
    if split_groups.isEmpty():
        return stars
    remaining = _remaining_tiles(members, split_groups, stars, block_weight)
    return stars.unionByName(_compute_stars(remaining, comparer))


def _remaining_tiles(
    members: DataFrame, split_groups: DataFrame, stars: DataFrame, block_weight: int
) -> DataFrame:
    """Build block pairs that compare each non-core member with every other member of its group."""
    cores = materialize_compacted(
        stars.groupBy("group", "centre")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "centre"))["centre"].alias("centre"))
        .join(split_groups, "group", "right")
    )
    star_members = stars.select(
        "group", "id", "centre", lit(True).alias("in_core")
    ).distinct()
    flagged_members = materialize(
        _filter_group_members(cores, members)
        .join(star_members, ["group", "id", "centre"], "left")
        .select(*members.columns, col("in_core").isNotNull().alias("in_core"))
    )
    in_core = col("in_core")
    group_stats = flagged_members.groupBy("group").agg(
        F.count("*").alias("size"),
        _count_blocks(~in_core, block_weight).alias("outer"),
        _count_blocks(in_core, block_weight).alias("inner"),
    )
    noncore_blocks = col("outer")
    core_blocks = col("inner")
    block_id = when(in_core, noncore_blocks + _assign_block(core_blocks)).otherwise(
        _assign_block(noncore_blocks)
    )
    tile = xxhash64("group", least(block_id, "partner"), greatest(block_id, "partner"))
    return (
        salted_join(
            flagged_members,
            materialize_compacted(group_stats.filter(noncore_blocks > 0)),
            ["group"],
            "id",
        )
        .withColumn(
            "partner",
            explode(
                _index_range(
                    when(in_core, noncore_blocks).otherwise(
                        noncore_blocks + core_blocks
                    )
                )
            ),
        )
        .select(*flagged_members.columns, tile.alias("tile"))
    )


def _filter_group_members(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Join members to `groups`, prefiltering before the shuffle because most are singletons."""
    return salted_join(
        bitmap_prefilter(members, groups, "group"), groups, ["group"], "id"
    )


def _count_blocks(condition: Column, block_weight: int) -> Column:
    """Count the blocks needed for matching members, capped so pivots do not outnumber the rest."""
    blocks_by_weight = F.sum(when(condition, col("weight")).otherwise(0)) / block_weight
    return ceil(least(blocks_by_weight, count_if(condition) / PIVOTS)).cast("int")


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(F.hash("id"), n_blocks)


def _index_range(count: Column | str) -> Column:
    return sequence(lit(0), (col(count) if isinstance(count, str) else count) - 1)


def _compute_stars(tiles: DataFrame, comparer: Comparer) -> DataFrame:
    # Pivots have the lowest sampling keys, so they sort first and become centres in every block.
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", deterministic_uniform("id"), "id"
    )
    schema = "group long, id long, centre long, lowest long"
    return materialize_compacted(
        map_batches(sorted_tiles, schema, partial(_search_tiles, comparer))
    )


def _search_tiles(comparer: Comparer, batches: Batches) -> Iterator[ColumnArrays]:
    for batch in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
        ids, in_core = batch["id"].to_numpy(), batch["in_core"].to_numpy(
            zero_copy_only=False
        )
        centres = np.concatenate(
            [
                start
                + _assign_star_centres(comparer(batch[start:end]), in_core[start:end])
                for start, end in pairwise(
                    find_run_offsets(batch["tile"].to_numpy()).tolist()
                )
            ]
        )
        min_ids = ids.copy()
        np.minimum.at(min_ids, centres, ids)
        linked_rows = np.flatnonzero(np.bincount(centres)[centres] > 1)
        yield {
            "group": batch["group"].take(linked_rows),
            "id": ids[linked_rows],
            "centre": ids[centres[linked_rows]],
            "lowest": min_ids[centres[linked_rows]],
        }


def _assign_star_centres(
    find_neighbours: Comparison, in_core: np.ndarray
) -> np.ndarray:
    """Return the first row of each row's component. Visited rows are dropped as candidates."""
    centres = np.full(len(in_core), -1)
    unvisited = np.arange(len(in_core))
    while len(unvisited):
        centre, unvisited = unvisited[0], unvisited[1:]
        centres[centre], frontier = centre, [centre]
        while frontier and len(unvisited):
            row = frontier.pop()
            neighbours = find_neighbours(
                row, unvisited[~in_core[unvisited]] if in_core[row] else unvisited
            )
            if len(neighbours):
                centres[neighbours] = centre
                frontier.extend(neighbours.tolist())
                unvisited = unvisited[centres[unvisited] < 0]
    return centres


def connected_components(stars: DataFrame) -> DataFrame:
    """Return `id` and `component_id` (the lowest reachable id) for linked ids, excluding the roots.

    Each row of `stars` is an edge from `id` to `lowest`, where `lowest <= id`. Each iteration
    redirects a node's edge to its parent (its lowest neighbour) to its grandparent, and moves its
    other edges to the parents of both endpoints (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). Path lengths halve with each iteration.
    """
    edges = stars.selectExpr("lowest AS low", "id AS high").filter("low < high")
    while True:
        endpoints = edges.select(explode(array("low", "high")).alias("id"), "low")
        agg_exprs = (
            "min(low) AS parent",
            "count(*) AS size",
            "min(low) = max(low) AS is_settled",
        )
        nodes = materialize_compacted(
            endpoints.groupBy("id").agg(*map(expr, agg_exprs))
        )
        if nodes.filter("NOT is_settled").isEmpty():
            return nodes.filter("parent < id").selectExpr(
                "id", "parent AS component_id"
            )
        for endpoint, other_endpoint in (("low", "high"), ("high", "low")):
            parents = nodes.drop("is_settled").toDF(
                endpoint, f"{endpoint}_parent", "size"
            )
            edges = salted_join(edges, parents, [endpoint], other_endpoint).drop("size")
        new_endpoint = "if(high_parent = low, high, high_parent)"
        edges = edges.selectExpr(
            f"least(low_parent, {new_endpoint}) AS low",
            f"greatest(low_parent, {new_endpoint}) AS high",
        )
        edges = materialize_compacted(edges.filter("low < high").distinct())
