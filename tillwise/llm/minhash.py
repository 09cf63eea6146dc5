"""Near-duplicate detection with b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010).

Documents with identical shingle sets are grouped first. LSH banding on the full MinHash values then
generates candidate pairs, and the low bits of those values estimate each pair's similarity. Text is
fetched only for the remaining candidates, to verify each pair with exact Jaccard similarity.
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    struct,
    when,
)

from tillwise.llm.arrays import (
    lengths_to_offsets,
    matrix_from_lists,
    matrix_to_lists,
    owners,
    rolling_hashes,
    row_sums,
    find_run_offsets,
    mix64,
    window_starts,
)
from tillwise.llm.batches import (
    ColumnArrays,
    add_columns,
    select_texts_with_id,
    iter_slices,
)
from tillwise.llm.linking import Comparison, connected_components, link_within_groups
from tillwise.llm.steps import salted_join, bitmap_prefilter, materialize, stored_job
from tillwise.llm.texts import Texts, Words

THRESHOLD = Fraction(80, 100)
SHINGLE_WORDS = 5
# The probability that a pair shares no LSH band is 3e-6 at similarity 0.8, and 7e-9 at 0.85.
BANDS, BAND_ROWS = 32, 5
NUM_PERMUTATIONS = BANDS * BAND_ROWS
BITS_PER_MINHASH = 2
# Acceptable probability that the similarity estimate rejects a pair that meets the threshold.
ESTIMATE_FALSE_NEGATIVE_RATE = 1e-9
BLOCK_DOCUMENTS = 2048
# When sizing blocks, each document counts as one, plus one per this many shingles.
_SHINGLES_PER_DOCUMENT = 256

_COLLISION_PROBABILITY = 2.0**-BITS_PER_MINHASH
_SET_KEY = ["set_hash", "set_check"]
_SKETCH_SCHEMA = "n_shingles long, set_hash long, set_check long, bands array<long>, signature array<int>"


def near_duplicates(
    docs: DataFrame,
    threshold: Fraction = THRESHOLD,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum id in the connected component) and `kept`.

    Each document is represented by its distinct five-word shingles after ASCII lowercasing; a text
    of one to four words is a single shingle. Documents are linked if their Jaccard similarity is at
    least `threshold`. Null texts and texts with no words are never linked. Rows that share an id
    are treated as one document. Rows with a null id are kept, with nulls in the other two columns.
    """
    components = _component_ids(
        select_texts_with_id(docs), Fraction(str(threshold)), block_documents
    )
    labelled = docs.drop("n_shingles", "component_id").join(
        components, "doc_id", "left"
    )
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Return the rows kept by `near_duplicates`, with the input schema and one row per non-null id."""
    kept_ids = near_duplicates(docs, threshold).filter("kept").select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


@stored_job
def _component_ids(
    texts: DataFrame, threshold: Fraction, block_documents: int
) -> DataFrame:
    sketches = materialize(
        add_columns(texts, _SKETCH_SCHEMA, sketch, "text").drop("text")
    )
    shared_columns = [
        first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    ]
    distinct_sets = materialize(
        sketches.groupBy(_SET_KEY).agg(
            F.min("doc_id").alias("id"), count("*").alias("size"), *shared_columns
        )
    )
    band_members = distinct_sets.filter("n_shingles > 0").select(
        explode("bands").alias("group"), "id", lit(1).alias("weight"), "signature"
    )
    min_estimate = estimate_lower_bound(float(threshold))
    candidates = link_within_groups(
        band_members, partial(_make_signature_comparison, min_estimate), block_documents
    )

    candidate_texts = materialize(
        candidates.groupBy("id")
        .agg(collect_set("centre").alias("groups"))
        .join(distinct_sets.select("id", "n_shingles", "signature"), "id")
        .join(
            bitmap_prefilter(texts.withColumnRenamed("doc_id", "id"), candidates, "id"),
            "id",
        )
        .dropDuplicates(["id"])
    )
    weight = (col("n_shingles") + _SHINGLES_PER_DOCUMENT).alias("weight")
    verified_edges = link_within_groups(
        candidate_texts.select(
            explode("groups").alias("group"), "id", weight, "signature", "text"
        ),
        partial(_make_exact_comparison, min_estimate, threshold),
        block_documents * _SHINGLES_PER_DOCUMENT,
    )

    labels = distinct_sets.select(*_SET_KEY, "id", "size").join(
        connected_components(verified_edges), "id", "left"
    )
    component_id = when(col("n_shingles") > 0, coalesce("component_id", "id"))
    return (
        salted_join(sketches, materialize(labels), _SET_KEY, "doc_id")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce(component_id, "doc_id")).alias("component_id"),
        )
    )


def shingle_sets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, with row offsets."""
    words = Words.of(Texts.of(text).lower())
    padding = np.where(words.counts > 0, np.maximum(SHINGLE_WORDS - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    starts, rows = window_starts(
        lengths_to_offsets(words.counts + padding), SHINGLE_WORDS
    )
    shingles = rolling_hashes(padded, SHINGLE_WORDS)[starts]
    for start, end in pairwise(find_run_offsets(rows).tolist()):
        shingles[start:end].sort()
    unique_indices = find_run_offsets(rows, shingles)[:-1]
    return shingles[unique_indices], np.searchsorted(
        rows[unique_indices], np.arange(len(text) + 1)
    )


def sketch(text: pa.Array) -> ColumnArrays:
    """Compute each text's shingle count, 128-bit set hash, LSH band keys and packed signature.

    The signature has one `NUM_PERMUTATIONS`-bit plane for each of the `BITS_PER_MINHASH` low bits.
    """
    shingles, offsets = shingle_sets(text)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty_rows]
    minhashes = np.zeros((len(text), NUM_PERMUTATIONS), np.uint32)
    for i, multiplier in enumerate(
        mix64(np.arange(NUM_PERMUTATIONS)).astype(np.uint32) | 1
    ):
        minhashes[non_empty_rows, i] = np.minimum.reduceat(values * multiplier, starts)
    # The low bits of a product do not depend on the operands' high bits, so mix the high bits in.
    minhashes ^= minhashes >> 15

    bands = mix64(np.arange(BANDS))
    for row in range(BAND_ROWS):
        bands = mix64(bands + minhashes[:, row::BAND_ROWS])
    bit_planes = np.hstack([minhashes >> bit & 1 for bit in range(BITS_PER_MINHASH)])
    return {
        "n_shingles": np.diff(offsets),
        "set_hash": row_sums(shingles, offsets, np.uint64).view(np.int64),
        "set_check": row_sums(mix64(shingles), offsets, np.uint64).view(np.int64),
        "bands": matrix_to_lists(bands.view(np.int64)),
        "signature": matrix_to_lists(np.packbits(bit_planes, axis=1).view(np.int32)),
    }


def estimate_similarity(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from matching b-bit MinHashes, correcting for random collisions."""
    bit_planes = (
        (signature ^ others)
        .view(np.uint32)
        .reshape(len(others), BITS_PER_MINHASH, NUM_PERMUTATIONS // 32)
    )
    mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(axis=1)
    return (1 - mismatches / NUM_PERMUTATIONS - _COLLISION_PROBABILITY) / (
        1 - _COLLISION_PROBABILITY
    )


def estimate_lower_bound(similarity: float) -> float:
    """Return the estimate cutoff that meets `ESTIMATE_FALSE_NEGATIVE_RATE` at this similarity."""
    p_match = _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * similarity
    pmf = (
        comb(NUM_PERMUTATIONS, n) * p_match**n * (1 - p_match) ** (NUM_PERMUTATIONS - n)
        for n in range(NUM_PERMUTATIONS + 1)
    )
    min_matches = sum(cdf <= ESTIMATE_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))
    return ((min_matches - 0.5) / NUM_PERMUTATIONS - _COLLISION_PROBABILITY) / (
        1 - _COLLISION_PROBABILITY
    )


def _make_signature_comparison(min_estimate: float, tile: pa.RecordBatch) -> Comparison:
    signatures = matrix_from_lists(tile["signature"])

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            estimate_similarity(signatures[row], signatures[candidates]) >= min_estimate
        ]

    return find_matches


def _make_exact_comparison(
    min_estimate: float, threshold: Fraction, tile: pa.RecordBatch
) -> Comparison:
    """Build an exact Jaccard comparison using bitsets of the shingles shared within the tile."""
    prefilter = _make_signature_comparison(min_estimate, tile)
    parts = [shingle_sets(tile["text"][rows]) for rows in iter_slices(tile["text"])]
    shingles = np.concatenate([hashes for hashes, _ in parts])
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    bit_indices = np.cumsum(counts > 1)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(tile), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitsets,
        (owners(lengths_to_offsets(sizes))[is_shared], bit_indices // 64),
        masks,
    )

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = prefilter(row, candidates)
        intersection = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        return candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]

    return find_matches
