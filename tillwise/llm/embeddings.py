"""Near-duplicate embedding detection using product quantisation and exact cosine verification."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tillwise.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    matrix_from_lists,
    matrix_to_lists,
    to_lists,
)
from tillwise.llm.batches import (
    Batches,
    ColumnArrays,
    add_columns,
    map_batches,
    rebatch_by_key,
)
from tillwise.llm.crowds import NO_CLIQUE, Cliques
from tillwise.llm.linking import connected_components
from tillwise.llm.quantiser import (
    SUBSPACE_WIDTH,
    ProbeSelector,
    Quantiser,
    l2_normalize,
)
from tillwise.llm.steps import (
    salted_join,
    materialize,
    materialize_compacted,
    stored_job,
    deterministic_uniform,
)

THRESHOLD = 0.9
SAMPLE_VALUES = 1 << 22
BLOCK_VALUES = 1 << 19
_QUERIES_AT_ONCE = 256
_LISTS_AT_ONCE = 64
# Margin for rounding error in the single-precision lookup tables.
_SLACK = 1e-4

_VECTOR_KEY = ["hash", "check"]


def near_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    sample_values: int = SAMPLE_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Add `n_links`, `component_id` (the lowest `vec_id` in the connected component) and `kept`.

    Two rows are linked only if the double-precision cosine similarity of their `embedding`s is at
    least `threshold`. Every such pair is found, because a vector probes each inverted list that
    could contain a neighbour. On unclustered data that is nearly every list, so the cost is
    quadratic. The index is fitted on a sample of at most `sample_values` vector elements and covers
    every row. Tasks compare blocks of about `block_values` elements. Identical vectors are searched
    once, and links within a clique are counted without pairwise comparison.

    Vectors that are null, zero or have a null or non-finite element get no links. Shorter vectors
    are zero-padded. Rows with the same id and vector count once. Rows with a null id are kept, with
    no links and a null `component_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    embeddings = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    link_stats = _find_similarity_links(
        embeddings, threshold, sample_values, block_values
    )
    return (
        vectors.drop("n_links", "component_id")
        .join(link_stats, "vec_id", "left")
        .withColumn("n_links", coalesce("n_links", lit(0)))
        .withColumn("component_id", coalesce("component_id", "vec_id"))
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


@stored_job
def _find_similarity_links(
    embeddings: DataFrame, threshold: float, sample_values: int, block_values: int
) -> DataFrame:
    """Return `n_links` and `component_id` for each valid vector.

    Identical vectors are deduplicated before the search, with their count stored in `size`.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = (
        embeddings.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .withColumn("hash", xxhash64("embedding"))
        .withColumn("check", xxhash64(lit(1), "embedding"))
    )
    vector_keys = materialize(valid_vectors.select("vec_id", *_VECTOR_KEY).distinct())
    sizes = vector_keys.groupBy(_VECTOR_KEY).agg(
        expr("min(vec_id) id"), expr("count(*) size")
    )
    unique_vectors = materialize(
        valid_vectors.drop("vec_id")
        .dropDuplicates(_VECTOR_KEY)
        .join(sizes, _VECTOR_KEY)
    )
    n_vectors, max_dim = unique_vectors.agg(
        F.count("*"), F.max(size("embedding"))
    ).first()
    if not n_vectors:
        return vector_keys.selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )

    width = ceil(max_dim / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    sample = _sample_vectors(unique_vectors, n_vectors, max(1, sample_values // width))
    sample = l2_normalize(_as_matrix(sample, width))
    cliques = Cliques.find(sample, threshold)
    quantiser = Quantiser.fit(cliques.thin_out(sample), n_vectors)
    encoded_schema = (
        "crowd int, home int, distance float, codes array<tinyint>, error float"
    )
    index = materialize(
        add_columns(
            unique_vectors,
            encoded_schema,
            partial(_encode, quantiser, cliques),
            "embedding",
        )
    )
    block_rows = max(1, block_values // width)
    counts, radii = _compute_list_stats(index, len(quantiser.centres))
    probes = ProbeSelector(quantiser.centres, radii, threshold)
    route = partial(
        _route_to_shards, probes, _group_lists_into_shards(counts, block_rows)
    )
    tiles = _build_tiles(
        add_columns(index, "probed array<int>", route, "embedding", "home"), block_rows
    )
    search = partial(_search_tiles, quantiser, probes)
    links = materialize_compacted(
        map_batches(tiles, "id long, lowest long, partners long", search)
    )
    links = links.unionByName(_links_within_cliques(index))

    labels = (
        unique_vectors.drop("embedding")
        .join(
            links.groupBy("id").agg(F.sum("partners").alias("partners")), "id", "left"
        )
        .join(connected_components(links), "id", "left")
    )
    return (
        salted_join(vector_keys, materialize(labels), _VECTOR_KEY, "vec_id")
        .groupBy("vec_id")
        .agg(
            expr("max(coalesce(partners, 0) + size - 1) AS n_links"),
            expr("min(coalesce(component_id, id)) AS component_id"),
        )
    )


def _sample_vectors(unique_vectors: DataFrame, n_vectors: int, count: int) -> pa.Array:
    """Sample the `count` vectors with the lowest hash-based keys, prefiltering before the sort."""
    sample_key = deterministic_uniform("hash")
    sample = (
        unique_vectors.filter(sample_key * n_vectors < 1.1 * count + 50)
        .orderBy(sample_key)
        .limit(count)
    )
    return sample.select("embedding").toArrow()["embedding"].combine_chunks()


def _compute_list_stats(
    index: DataFrame, n_lists: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size and radius of each inverted list, computed over all rows.

    Safe to collect, because the sample size bounds the number of lists.
    """
    counts = np.zeros(n_lists, np.int64)
    radii = np.full(n_lists, -1.0)
    for list_id, count, radius in (
        index.groupBy("home").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[list_id], radii[list_id] = count, radius
    return counts, radii


def _group_lists_into_shards(counts: np.ndarray, block_rows: int) -> np.ndarray:
    """Pack inverted lists into shards and return the first list id of each shard.

    A shard holds consecutive lists that fit in one block, or a single oversized list. A vector is
    sent to a shard once, however many of its lists it probes.
    """
    shard_starts, shard_rows = [0], 0
    for list_id, count in enumerate(counts.tolist()):
        if shard_rows and shard_rows + count > block_rows:
            shard_starts.append(list_id)
            shard_rows = 0
        shard_rows += count
    return np.array(shard_starts)


def _links_within_cliques(index: DataFrame) -> DataFrame:
    clique_members = index.filter(col("crowd") != NO_CLIQUE)
    totals = clique_members.groupBy("crowd").agg(
        F.min("id").alias("lowest"), F.sum("size").alias("total")
    )
    with_totals = clique_members.join(broadcast(totals), "crowd")
    return with_totals.selectExpr("id", "lowest", "total - size AS partners")


def _build_tiles(index: DataFrame, block_rows: int) -> DataFrame:
    """Pair each block of a shard's members with each block of the queries that probe the shard.

    Each clique gets its own blocks, which are not paired with each other.
    """
    shard_probes = index.select("*", posexplode("probed").alias("choice", "shelf"))
    is_member = col("choice") == 0
    block_counts = shard_probes.groupBy("shelf", "crowd").agg(
        F.ceil(count_if(is_member) / block_rows).cast("int").alias("rows"),
        F.ceil(F.count("*") / block_rows).cast("int").alias("columns"),
    )
    # Small enough to broadcast: the sample size bounds the shards and `MAX_CLIQUES` the cliques.
    plan = materialize_compacted(
        block_counts.selectExpr("shelf", "crowd AS member_crowd", "rows")
        .join(
            block_counts.selectExpr("shelf", "crowd AS query_crowd", "columns"), "shelf"
        )
        .filter(
            f"rows > 0 AND (member_crowd != query_crowd OR member_crowd = {NO_CLIQUE})"
        )
    )

    def replicate_to_tiles(
        df: DataFrame, count_col: str, row: Column, column: Column
    ) -> DataFrame:
        planned = df.join(
            broadcast(plan), [key for key in plan.columns if key in df.columns]
        )
        replicas = planned.withColumn(
            "copy", explode(sequence(lit(0), col(count_col) - 1))
        )
        tile = xxhash64("shelf", "member_crowd", "query_crowd", row, column).alias(
            "tile"
        )
        return replicas.select(
            tile, "home", "id", "size", "embedding", "codes", "error"
        )

    id_hash, replica_id = F.hash("id"), col("copy")
    members = shard_probes.filter(is_member).withColumnRenamed("crowd", "member_crowd")
    members = replicate_to_tiles(members, "columns", pmod(id_hash, "rows"), replica_id)
    queries = shard_probes.withColumnRenamed("crowd", "query_crowd")
    queries = replicate_to_tiles(queries, "rows", replica_id, pmod(id_hash, "columns"))
    tiles = members.unionByName(
        queries.drop("codes", "error"), allowMissingColumns=True
    )
    return tiles.repartition("tile").sortWithinPartitions("tile", "id")


def _as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Return a zero-padded float64 matrix, scaling rows by powers of two so no square overflows."""
    values, offsets = from_lists(column)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values.to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _encode(
    quantiser: Quantiser, cliques: Cliques, embedding: pa.Array
) -> ColumnArrays:
    vectors = l2_normalize(_as_matrix(embedding, quantiser.centres.shape[1]))
    assignments, codes, errors = quantiser.encode(vectors)
    return {
        "crowd": cliques.of(vectors),
        "home": assignments,
        "distance": np.linalg.norm(vectors - quantiser.centres[assignments], axis=1),
        "codes": matrix_to_lists(codes),
        "error": errors,
    }


def _route_to_shards(
    probes: ProbeSelector, shard_starts: np.ndarray, embedding: pa.Array, home: pa.Array
) -> ColumnArrays:
    """Return the shards each vector probes in ascending order, which puts its own shard first."""
    vectors = _as_matrix(embedding, probes.centres.shape[1])
    assignments = home.to_numpy()
    list_ids = np.arange(len(probes.centres))
    probed_shards = []
    counts = []
    for start in range(0, len(vectors), _QUERIES_AT_ONCE):
        rows = slice(start, start + _QUERIES_AT_ONCE)
        probe_mask = probes.needed(vectors[rows], assignments[rows], list_ids)
        shard_mask = np.logical_or.reduceat(
            probe_mask | (list_ids == assignments[rows, None]), shard_starts, axis=1
        )
        probed_shards.append(np.nonzero(shard_mask)[1])
        counts.append(shard_mask.sum(axis=1))
    return {
        "probed": to_lists(
            np.concatenate(probed_shards), lengths_to_offsets(np.concatenate(counts))
        )
    }


def _search_tiles(
    quantiser: Quantiser, probes: ProbeSelector, batches: Batches
) -> Iterator[ColumnArrays]:
    """For each tile, yield each linked unique vector's neighbour count and lowest connected id."""
    for tile in rebatch_by_key(batches, "tile"):
        ids, nodes = np.unique(tile["id"].to_numpy(), return_inverse=True)
        sizes = tile["size"].to_numpy()
        degrees = np.zeros(len(ids), np.int64)
        lowest = np.arange(len(ids))
        for left, right in _find_linked_pairs(quantiser, probes, tile):
            np.add.at(degrees, nodes[left], sizes[right])
            np.add.at(degrees, nodes[right], sizes[left])
            _unite(lowest, nodes[left], nodes[right])
        is_linked = degrees > 0
        yield {
            "id": ids[is_linked],
            "lowest": ids[lowest[is_linked]],
            "partners": degrees[is_linked],
        }


def _find_linked_pairs(
    quantiser: Quantiser, probes: ProbeSelector, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the links this tile is responsible for, as pairs of row indices."""
    is_member = tile["codes"].is_valid().to_numpy(zero_copy_only=False)
    ids = tile["id"].to_numpy()
    assignments = tile["home"].to_numpy()
    vectors = _as_matrix(tile["embedding"], quantiser.centres.shape[1])
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = l2_normalize(vectors)

    for list_id, query_rows in _probing_rows(probes, vectors, assignments, is_member):
        members = np.flatnonzero(is_member & (assignments == list_id))
        codes = matrix_from_lists(tile["codes"].take(members))
        # The member's quantisation error bounds the cosine error, so there are no false negatives.
        cutoffs = (
            probes.threshold - _SLACK - tile["error"].take(members).to_numpy()[:, None]
        )
        for start in range(0, len(query_rows), _QUERIES_AT_ONCE):
            queries = query_rows[start : start + _QUERIES_AT_ONCE]
            is_candidate = (
                quantiser.approximate_cosines(list_id, codes, unit_vectors[queries])
                >= cutoffs
            )
            left = members[is_candidate.any(axis=1)]
            right = queries[is_candidate.any(axis=0)]
            exact_cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            # A pair within one list appears twice; count it only when the member has the higher id.
            is_higher = ids[left, None] > ids[right]
            is_lower = ids[left, None] < ids[right]
            should_count = is_higher | (is_lower & (assignments[right] != list_id))
            rows, columns = np.nonzero(
                should_count & (exact_cosines >= probes.threshold)
            )
            yield left[rows], right[columns]


def _probing_rows(
    probes: ProbeSelector,
    vectors: np.ndarray,
    assignments: np.ndarray,
    is_member: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each inverted list with members in a tile, and the query rows probing it."""
    list_ids = np.unique(assignments[is_member])
    queries = np.flatnonzero(~is_member)
    for start in range(0, len(list_ids), _LISTS_AT_ONCE):
        list_batch = list_ids[start : start + _LISTS_AT_ONCE]
        probe_mask = probes.needed(vectors[queries], assignments[queries], list_batch)
        yield from (
            (list_id, queries[mask])
            for list_id, mask in zip(list_batch.tolist(), probe_mask.T)
        )


def _unite(lowest: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find array `lowest` in place, using the lowest node as root."""
    while (is_unmerged := lowest[left] != lowest[right]).any():
        left = lowest[left[is_unmerged]]
        right = lowest[right[is_unmerged]]
        np.minimum.at(lowest, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := lowest[lowest], lowest):
            lowest[:] = grandparents
