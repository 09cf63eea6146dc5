"""Principal component analysis (PCA) of purchase behaviour, and projection of buyers."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.operators.features import Features
from tillwise.operators.sparse import (
    SparseRows,
    broadcast_model,
    check_model_size,
    get_model_size_limit,
    repeated_passes,
)

# Larger blocks need fewer passes over the buyers. The solver restarts at `_BASIS_BLOCKS` blocks.
BLOCK_AXES = 32
_BASIS_BLOCKS = 6
_NOISE = 1e-9


class NotConvergedError(ArithmeticError):
    """Raised when the eigenvectors do not converge within the allowed number of passes."""


def compute_top_eigenvectors(
    vectors: DataFrame,
    products: pd.Index,
    scale: np.ndarray,
    shift: np.ndarray,
    count: int,
    tolerance: float = 1e-9,
    seed: int = 42,
    max_passes: int = 2000,
) -> np.ndarray:
    """Return the top `count` eigenvectors of `(X * scale)'(X * scale) - shift shift'` as columns.

    X is `vectors`; `scale` must normalize the matrix's nonzero diagonal entries to 1. Each
    eigenvector is signed so that its largest loading is positive, or is all zeros if it has no
    variance. The matrix is never materialized: each pass over the buyers multiplies it by a block
    of trial vectors. Iteration stops when the residuals are within `tolerance` relative to the top
    eigenvalue, or raises `NotConvergedError` after `max_passes`.
    """
    components = np.zeros((len(products), count))
    if not scale.any():
        return components
    block_size_limit = get_model_size_limit() // (_BASIS_BLOCKS * len(products))
    block_size = min(len(products), max(count + 2, min(BLOCK_AXES, block_size_limit)))
    check_model_size(len(products) * block_size, "the axes")
    initial_block = np.random.default_rng(seed).standard_normal(
        (len(products), block_size)
    )
    with repeated_passes(vectors, products) as run_pass:

        def multiply(block: np.ndarray) -> np.ndarray:
            sums = run_pass(_multiply_gram, block.size, block * scale[:, None])
            return sums.reshape(block.shape) * scale[:, None] - np.outer(
                shift, shift @ block
            )

        eigenvalues, eigenvectors = _block_lanczos(
            multiply, initial_block, count, tolerance, max_passes
        )
    for i, column in enumerate(np.argsort(-eigenvalues)[:count]):
        if eigenvalues[column] > _NOISE * eigenvalues.max():
            magnitudes = np.abs(eigenvectors[:, column])
            max_index = (magnitudes >= magnitudes.max() * (1 - _NOISE)).argmax()
            components[:, i] = eigenvectors[:, column] * np.sign(
                eigenvectors[max_index, column]
            )
    return components


def project_onto_principal_components(features: Features, count: int = 2) -> DataFrame:
    """Project each buyer's z-scores onto the principal components, as `pc1`, `pc2`, etc."""
    scaler = features.scaler
    shift = scaler.mean * scaler.factors
    scale = scaler.factors / np.sqrt(max(features.buyers, 1))
    components = compute_top_eigenvectors(
        features.vectors, scaler.products, scale, shift, count
    )
    loadings = components * scaler.factors[:, None]
    model = broadcast_model(
        features.vectors, scaler.products, loadings, shift @ components
    )
    component_names = [f"pc{i}" for i in range(1, count + 1)]

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, loadings, projected_mean = model.value
        for batch in batches:
            scores = (
                SparseRows.of(batch["entries"], products).dot(loadings) - projected_mean
            )
            yield pa.record_batch(
                [batch["customer_id"], *scores.T], ["customer_id", *component_names]
            )

    schema = ", ".join(
        ["customer_id bigint", *(f"{name} double" for name in component_names)]
    )
    return features.vectors.mapInArrow(project_batches, schema)


def _block_lanczos(
    multiply: Callable[[np.ndarray], np.ndarray],
    block: np.ndarray,
    count: int,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top eigenvalues and eigenvectors with restarted block Lanczos.

    Each pass extends the basis with the residuals, which span the next block of the Krylov
    subspace. A full basis restarts from the top third of its Ritz vectors.
    """
    block_size = block.shape[1]
    basis = basis_images = block[:, :0]
    for _ in range(max_passes):
        block = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        basis_images = np.hstack([basis_images, multiply(block)])
        ritz_values, rotation = np.linalg.eigh(basis.T @ basis_images)
        top_indices = np.argsort(-ritz_values)[: block_size * _BASIS_BLOCKS // 3]
        ritz_vectors = basis @ rotation[:, top_indices]
        ritz_images = basis_images @ rotation[:, top_indices]
        block = (ritz_images - ritz_vectors * ritz_values[top_indices])[:, :block_size]
        is_exact = basis.shape[1] == len(basis)
        if (
            is_exact
            or np.linalg.norm(block[:, :count], axis=0).max()
            <= tolerance * ritz_values[-1]
        ):
            return ritz_values[top_indices], ritz_vectors
        if basis.shape[1] >= block_size * _BASIS_BLOCKS:
            basis, basis_images = ritz_vectors, ritz_images
    raise NotConvergedError(f"the leading axes are unsettled after {max_passes} passes")


def _multiply_gram(rows: SparseRows, block: np.ndarray) -> np.ndarray:
    """Compute X'(X block) for a subset of the rows of X."""
    return (
        rows.transposed(len(block)).dot(rows.dot(np.ascontiguousarray(block))).ravel()
    )
