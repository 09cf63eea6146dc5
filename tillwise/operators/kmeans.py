"""Euclidean K-Means on z-scores, fitting multiple initializations in each pass over the buyers.

MLlib fits one initialization at a time and does not accept initial centroids from Python. Here the
hundred fits of an elbow curve share their passes, and manually maintained segments can be refined.
Buyers are not shuffled: each task computes partial sums against the broadcast centroids. Centroids
are stored as mean quantities, and scaling is applied as one weight per product.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by

from tillwise.operators.features import Features, Scaler
from tillwise.operators.sparse import (
    BLOCK_VALUES,
    STEP_VALUES,
    SparseRows,
    broadcast_model,
    check_model_size,
    get_model_size_limit,
    repeated_passes,
    iter_bounded_slices,
)

SEGMENT_COUNT = 4
MAX_ELBOW_K = 10

# Distances within this relative tolerance of each other, or of 0, differ only by round-off error.
_ROUNDOFF_TOLERANCE = 1e-12
_FLOAT32_EPS = float(np.finfo(np.float32).eps)
_CENTRE_VALUES_PER_STEP = 80_000


@dataclass(frozen=True)
class KMeansConfig:
    """K-Means settings. A run converges when its total squared centroid shift is <= `tolerance`."""

    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    seed: int = 42


@dataclass
class KMeansFit:
    """State of one run: the `centres` of its last assignment, its `inertia` and cluster `means`."""

    centres: np.ndarray
    means: np.ndarray
    inertia: float = np.inf
    settled: bool = False


def squared_distances(
    rows: SparseRows, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared z-score distances, with one row per centroid and one column per buyer."""
    weighted = centroids * weights
    sq_norms = rows.row_sums(np.square(rows.values) * weights[rows.slots])
    distances = np.ascontiguousarray(rows.dot(np.ascontiguousarray(-2 * weighted.T)).T)
    distances += (weighted * centroids).sum(axis=1)[:, None]
    distances += sq_norms
    distances[distances <= _ROUNDOFF_TOLERANCE * sq_norms] = 0
    return distances


def find_nearest_centroids(distances: np.ndarray) -> np.ndarray:
    """Return the index of each buyer's nearest centroid, breaking ties by lowest index."""
    return (distances <= distances.min(axis=0) * (1 + _ROUNDOFF_TOLERANCE)).argmax(
        axis=0
    )


def assign(
    vectors: DataFrame,
    scaler: Scaler,
    centroids: np.ndarray,
    segment_ids: Sequence[int] | None = None,
    reference_centroids: np.ndarray | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return each buyer's nearest `segment` and squared `distance`, or nulls without centroids.

    `segment_ids` labels the centroids, by default from 0. If `reference_centroids` is given, the
    distance is measured to the assigned segment's reference centroid instead. The `kept` columns of
    `vectors` are passed through.
    """
    schema = "customer_id bigint, segment int, distance double"
    schema += "".join(
        f", {name} {dtype}" for name, dtype in vectors.select(*kept).dtypes
    )
    if not len(centroids):
        nulls = "int(NULL) segment", "double(NULL) distance"
        return vectors.selectExpr("customer_id", *nulls, *kept)
    labels = np.array(
        range(len(centroids)) if segment_ids is None else segment_ids, np.int32
    )
    model = broadcast_model(
        vectors, scaler.products, scaler.factors**2, centroids, reference_centroids
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, weights, assignment_centroids, distance_centroids = model.value
        for batch in batches:
            for span, rows in SparseRows.of(batch["entries"], products).parts(
                len(assignment_centroids)
            ):
                distances = squared_distances(rows, weights, assignment_centroids)
                assignments = find_nearest_centroids(distances)
                if distance_centroids is not None:
                    distances = squared_distances(rows, weights, distance_centroids)
                yield pa.record_batch(
                    {
                        "customer_id": batch["customer_id"][span],
                        "segment": labels[assignments],
                        "distance": distances[assignments, np.arange(rows.height)],
                        **{name: batch[name][span] for name in kept},
                    }
                )

    return vectors.mapInArrow(assign_batches, schema)


def run_lloyd(
    features: Features,
    initial_centroids: Sequence[np.ndarray],
    search: KMeansConfig,
    refill: bool = True,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm over all buyers from each set of initial centroids.

    With `refill`, an empty cluster is reseeded at the buyer farthest from any centroid, or dropped
    if every buyer coincides with a centroid. Without it, the centroid is left unchanged.
    """
    fits = [KMeansFit(centroids, centroids) for centroids in initial_centroids]
    with repeated_passes(features.vectors, features.scaler.products) as run_pass:
        for _ in range(search.max_iterations):
            active_fits = [fit for fit in fits if not fit.settled]
            if not active_fits:
                break
            for chunk in iter_bounded_slices(
                np.array([fit.means.size for fit in active_fits]),
                get_model_size_limit(),
            ):
                _run_lloyd_step(
                    run_pass, features, active_fits[chunk], search.tolerance, refill
                )
    return fits


def fit_best_per_k(
    features: Features, ks: Sequence[int], search: KMeansConfig = KMeansConfig()
) -> dict[int, KMeansFit]:
    """Return the fit with the lowest inertia for each k. Requires at least one buyer."""
    check_model_size(max(ks) * len(features.scaler.products), "the centres")
    seeds = _init_centroids(features, max(ks), search)
    overall_mean = [features.scaler.mean[None]]
    runs = [
        (k, centroids[:k])
        for k in ks
        for centroids in (seeds if k > 1 else overall_mean)
    ]
    best_fits: dict[int, KMeansFit] = {}
    for (k, _), fit in zip(runs, run_lloyd(features, [c for _, c in runs], search)):
        if k not in best_fits or fit.inertia < best_fits[k].inertia * (
            1 - _ROUNDOFF_TOLERANCE
        ):
            best_fits[k] = fit
    return best_fits


def elbow_curve(
    features: Features,
    largest_k: int = MAX_ELBOW_K,
    search: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Return the lowest `inertia` for each `k`. Once it flattens, more segments add little."""
    ks = range(1, min(largest_k, features.buyers) + 1)
    fits = fit_best_per_k(features, ks, search) if ks else {}
    curve = {
        "k": pa.array(ks, pa.int32()),
        "inertia": pa.array([fits[k].inertia for k in ks], pa.float64()),
    }
    return features.vectors.sparkSession.createDataFrame(pa.table(curve))


def _run_lloyd_step(
    run_pass: Callable,
    features: Features,
    fits: Sequence[KMeansFit],
    tolerance: float,
    refill: bool,
) -> None:
    """Assign all buyers to each fit's current means in a single pass, then update the means."""
    weights = features.scaler.factors**2
    centroids = np.concatenate([fit.means for fit in fits])
    offsets = np.cumsum([0, *(len(fit.means) for fit in fits)])
    sums = run_pass(
        _compute_cluster_sums,
        len(centroids) * (len(weights) + 2),
        weights,
        centroids,
        offsets,
    )
    for fit, fit_sums in zip(
        fits, np.split(sums.reshape(len(centroids), -1), offsets[1:-1])
    ):
        counts = fit_sums[:, :1]
        inertia = fit_sums[:, 1]
        totals = fit_sums[:, 2:]
        fit.centres, fit.inertia = fit.means, float(inertia.sum())
        fit.means = np.divide(totals, counts, out=fit.centres.copy(), where=counts > 0)
        fit.settled = (np.square(fit.means - fit.centres) * weights).sum() <= tolerance
        if refill and not counts.all():
            fit.means, fit.settled = (
                _reseed_empty_clusters(features, fit.means, counts[:, 0] == 0),
                False,
            )


def _compute_cluster_sums(
    buyers: SparseRows, weights: np.ndarray, centroids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each cluster's size, inertia and vector sum as a flat array."""
    sums = np.zeros((len(centroids), len(weights) + 2))
    ks = np.diff(offsets)
    # Group the fits so that each group's centroids stay in the CPU cache while buyers are scored.
    groups = [
        (centroids[offsets[chunk.start] : offsets[chunk.stop]], ks[chunk])
        for chunk in iter_bounded_slices(ks * len(weights), _CENTRE_VALUES_PER_STEP)
    ]
    for _, rows in buyers.parts(
        max(len(group_centroids) for group_centroids, _ in groups)
    ):
        sq_norms = rows.row_sums(np.square(rows.values) * weights[rows.slots])
        assignments = np.vstack(
            [_assign_clusters(rows, sq_norms, weights, *group) for group in groups]
        )
        sums += _sum_by_assignment(rows, sq_norms, assignments, ks, len(weights))
    counts, sq_norms, totals, weighted = (
        sums[:, :1],
        sums[:, 1],
        sums[:, 2:],
        centroids * weights,
    )
    inertia = sq_norms + (weighted * (counts * centroids - 2 * totals)).sum(axis=1)
    sums[:, 1] = np.where(inertia > _ROUNDOFF_TOLERANCE * sq_norms, inertia, 0)
    return sums.ravel()


def _assign_clusters(
    rows: SparseRows,
    sq_norms: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
    ks: np.ndarray,
) -> np.ndarray:
    """Return the same assignments as `find_nearest_centroids`, with one row per fit.

    `sq_norms` are the buyers' squared norms. A single-precision assignment is accepted if no other
    centroid is within the worst-case rounding error. The few ambiguous buyers are recomputed in
    double precision.
    """
    weighted = centroids * weights
    centroid_sq_norms = (weighted * centroids).sum(axis=1)
    scores = rows.rough_dot(-2 * weighted.T)
    scores += centroid_sq_norms.astype(np.float32)[:, None]
    error = (rows.lengths + 8) * _FLOAT32_EPS + 4 * _ROUNDOFF_TOLERANCE
    error_terms = np.stack(
        [error, 2 * error * np.sqrt(sq_norms), 4 * _ROUNDOFF_TOLERANCE * sq_norms],
        dtype=np.float32,
    )

    group_assignments = []
    is_ambiguous = np.zeros(rows.height, bool)
    offset = 0
    for k, group in groupby(ks):
        group_slice = slice(offset, offset + k * len(list(group)))
        index_dtype = np.min_scalar_type(k)
        fit_scores = scores[group_slice].reshape(-1, k, rows.height)
        offset = group_slice.stop
        max_sq_norms = (
            centroid_sq_norms[group_slice].reshape(-1, k).max(axis=1, keepdims=True)
        )
        threshold = (
            fit_scores.min(axis=1)
            + (max_sq_norms ** [1, 0.5, 0]).astype(np.float32) @ error_terms
        )
        is_near = (fit_scores <= threshold[:, None]).view(np.uint8)
        group_assignments.append(
            (is_near * np.arange(k, dtype=index_dtype)[:, None]).max(axis=1)
        )
        is_ambiguous |= (
            (is_near.sum(axis=1, dtype=index_dtype) != 1) | ~np.isfinite(threshold)
        ).any(axis=0)
    assignments = np.concatenate(group_assignments)
    ambiguous_indices = np.flatnonzero(is_ambiguous)
    for span, ambiguous_rows in rows.take(ambiguous_indices).parts(len(weights)):
        ambiguous_sq_norms = sq_norms[ambiguous_indices[span]]
        distances = (
            -2 * weighted @ ambiguous_rows.dense(len(weights)).T
            + centroid_sq_norms[:, None]
        )
        distances += ambiguous_sq_norms
        distances[distances <= _ROUNDOFF_TOLERANCE * ambiguous_sq_norms] = 0
        assignments[:, ambiguous_indices[span]] = [
            find_nearest_centroids(fit) for fit in np.split(distances, ks.cumsum()[:-1])
        ]
    return assignments


def _sum_by_assignment(
    rows: SparseRows,
    sq_norms: np.ndarray,
    assignments: np.ndarray,
    ks: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the size, sum of `sq_norms` and vector sum for each cluster of each fit.

    Several fits share one scan of the entries, which sums by each combination of their assignments.
    """
    sums, start = [], 0
    while start < len(ks):
        stop = start + 1
        while stop < len(ks) and ks[start : stop + 1].prod() * width <= STEP_VALUES:
            stop += 1
        joint_labels = np.zeros(rows.height, np.intp)
        for fit in range(start, stop):
            joint_labels = joint_labels * ks[fit] + assignments[fit]
        bin_indices = rows.spread(joint_labels * width)
        bin_indices += rows.slots
        totals = np.bincount(bin_indices, rows.values, ks[start:stop].prod() * width)
        for k, labels in zip(ks[start:stop], assignments[start:stop]):
            totals = totals.reshape(k, -1, width)
            cluster_stats = np.bincount(labels, minlength=k), np.bincount(
                labels, sq_norms, k
            )
            sums.append(np.column_stack([*cluster_stats, totals.sum(axis=1)]))
            totals = totals.sum(axis=0)
        start = stop
    return np.concatenate(sums)


def _to_sparse_rows(table: pa.Table, scaler: Scaler) -> SparseRows:
    return SparseRows.of(table["entries"].combine_chunks(), scaler.products)


def _init_centroids(
    features: Features, k: int, search: KMeansConfig
) -> list[np.ndarray]:
    """Initialize each run with greedy k-means++ over all buyers; any prefix seeds a smaller k.

    A run gets fewer than `k` centroids only if every buyer coincides with one of them.
    """
    num_trials = 2 + int(np.log(k))
    width = len(features.scaler.products)
    values_per_run = np.full(search.starts, (k + num_trials) * width)
    return [
        centroids
        for chunk in iter_bounded_slices(values_per_run, get_model_size_limit())
        for centroids in _init_centroids_batch(
            features, k, num_trials, search, range(search.starts)[chunk]
        )
    ]


def _init_centroids_batch(
    features: Features,
    k: int,
    num_trials: int,
    search: KMeansConfig,
    run_ids: Sequence[int],
) -> list[np.ndarray]:
    """Initialize a batch of runs, adding each run's lowest-inertia candidate on every pass."""
    centroids = dict.fromkeys(run_ids, np.zeros((0, len(features.scaler.products))))
    candidates = dict(centroids)
    for step in range(k + 1):
        results = _evaluate_candidates(
            features, centroids, candidates, num_trials, [search.seed, step]
        )
        for run_id, (best, inertia, sampled) in results.items():
            centroids[run_id] = np.vstack(
                [centroids[run_id], candidates.pop(run_id)[best : best + 1]]
            )
            if inertia:
                candidates[run_id] = sampled if step else sampled[:1]
        if not candidates:
            break
    return list(centroids.values())


def _evaluate_candidates(
    features: Features,
    centroids: dict[int, np.ndarray],
    candidates: dict[int, np.ndarray],
    num_trials: int,
    seed: list[int],
) -> dict[int, tuple[int, float, np.ndarray]]:
    """Return each run's best candidate index, the resulting inertia and the next candidates.

    The next candidates are sampled for every current candidate in the same pass, with probability
    proportional to a buyer's squared distance from the nearest centroid, or uniformly if there are
    no centroids yet. Sampling keys use hashed buyer ids, so they do not depend on partitioning.
    """
    scaler = features.scaler
    centroid_counts = {run_id: len(centroids[run_id]) for run_id in candidates}
    point_sets = [
        np.vstack([centroids[run_id], candidates[run_id]]) for run_id in candidates
    ]
    model = broadcast_model(
        features.vectors, scaler.products, scaler.factors**2, *point_sets
    )

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products, weights, *point_sets = model.value
        for batch in batches:
            rows = SparseRows.of(batch["entries"], products)
            ids = batch["customer_id"].to_numpy()
            run_distances = _iter_squared_distances(rows, weights, point_sets)
            for (run_id, count), distances in zip(
                centroid_counts.items(), run_distances
            ):
                min_distances = np.ones((1, rows.height))
                if len(distances):
                    min_distances = np.minimum(
                        distances[count:], distances[:count].min(0, initial=np.inf)
                    )
                salts = np.random.default_rng([*seed, run_id]).integers(
                    2**63, size=(num_trials, 1)
                )
                hashes = (
                    pd.util.hash_array((ids ^ salts).ravel()).reshape(num_trials, -1)
                    >> 12
                )
                sampling_keys = min_distances[:, None] / -np.log((hashes + 0.5) / 2**52)
                candidate, trial = np.indices(sampling_keys.shape[:2]).reshape(2, -1)
                yield pa.record_batch(
                    {
                        "start": np.full(len(trial), run_id),
                        "candidate": candidate,
                        "trial": trial,
                        "inertia": min_distances.sum(axis=1)[candidate],
                        "speed": sampling_keys.max(axis=2).ravel(),
                        "entries": batch["entries"].take(
                            sampling_keys.argmax(axis=2).ravel()
                        ),
                    }
                )

    group_keys = ["start", "candidate", "trial"]
    schema = (
        "start long, candidate long, trial long, inertia double, speed double, entries "
    )
    samples = (
        features.vectors.mapInArrow(
            sample_candidates, schema + dict(features.vectors.dtypes)["entries"]
        )
        .groupBy(group_keys)
        .agg(
            F.sum("inertia").alias("inertia"),
            max_by("entries", "speed").alias("entries"),
        )
        .toArrow()
        .sort_by([(key, "ascending") for key in group_keys])
    )
    model.destroy()

    results = {}
    for run_id in candidates:
        run_samples = samples.filter(samples["start"].to_numpy() == run_id)
        inertias = run_samples["inertia"].to_numpy()[::num_trials]
        best = int(find_nearest_centroids(inertias))
        sampled = _to_sparse_rows(
            run_samples.slice(best * num_trials, num_trials), scaler
        ).dense(len(scaler.products))
        results[run_id] = best, inertias[best], sampled
    return results


def _iter_squared_distances(
    rows: SparseRows, weights: np.ndarray, point_sets: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield `squared_distances` to each point set, batching as many sets as fit in a block."""
    sizes = np.array([len(points) for points in point_sets])
    for chunk in iter_bounded_slices(sizes * rows.height, BLOCK_VALUES):
        distances = squared_distances(rows, weights, np.vstack(point_sets[chunk]))
        yield from np.split(distances, sizes[chunk].cumsum()[:-1])


def _reseed_empty_clusters(
    features: Features, centroids: np.ndarray, is_empty: np.ndarray
) -> np.ndarray:
    distances = assign(features.vectors, features.scaler, centroids[~is_empty])
    farthest = distances.orderBy(desc("distance"), "customer_id").first()
    if farthest.distance == 0:
        return centroids[~is_empty]
    vector = features.vectors.where(
        col("customer_id") == farthest.customer_id
    ).toArrow()
    reseeded = centroids.copy()
    reseeded[is_empty.argmax()] = _to_sparse_rows(vector, features.scaler).dense(
        centroids.shape[1]
    )[0]
    return reseeded
