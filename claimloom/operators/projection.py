"""Dimensionality reduction of sparse rows using principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def project_onto_principal_components(
    df: DataFrame, num_features: int, num_components: int
) -> DataFrame:
    """Replace ``entries`` with ``vector``, its L2-normalised projection onto the top principal components.

    ``df`` has a key column and ``entries``, an array of (index, value) with indices below
    ``num_features``; it is read twice. Rows are L2-normalised first. Each task computes a partial
    Gram matrix of the features, and only the sum of these is collected to the driver.
    """
    key_field = df.schema[0]

    # Executor-side functions are nested so that executors do not need this package installed.
    def normalize_rows(matrix: np.ndarray) -> np.ndarray:
        return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)

    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    def to_dense_matrix(batch: pa.RecordBatch) -> np.ndarray:
        """Return normalised rows plus a column of ones, which adds the sums and row count to the Gram matrix."""
        indices, values = batch["entries"].flatten().flatten()
        matrix = np.zeros((batch.num_rows, num_features))
        matrix[batch["entries"].value_parent_indices(), indices] = values
        return np.column_stack([normalize_rows(matrix), np.ones(batch.num_rows)])

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((num_features + 1, num_features + 1))
        for matrix in map(to_dense_matrix, batches):
            partial_gram += matrix.T @ matrix
        yield pa.record_batch(
            {"place": np.arange(num_features + 1), "sums": to_list_array(partial_gram)}
        )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = np.stack(partials["sums"].to_numpy()).sum(axis=0, keepdims=True)
        return pa.table({"place": partials["place"][:1], "sums": to_list_array(sums)})

    schema = "place bigint, sums array<double>"
    partial_sums = df.mapInArrow(compute_partial_gram, schema)
    totals = (
        partial_sums.groupBy("place").applyInArrow(merge_partial_sums, schema).toArrow()
    )
    gram = np.zeros((num_features + 1, num_features + 1))
    for index, sums in zip(totals["place"].to_numpy(), totals["sums"].to_numpy()):
        gram[index] = sums
    projection = _compute_projection_matrix(gram, num_components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_list_array(normalize_rows(to_dense_matrix(batch) @ projection))
            yield pa.record_batch(
                {key_field.name: batch[key_field.name], "vector": vectors}
            )

    return df.mapInArrow(
        project,
        f"{key_field.name} {key_field.dataType.simpleString()}, vector array<double>",
    )


def _compute_projection_matrix(gram: np.ndarray, num_components: int) -> np.ndarray:
    """Return the matrix that centres and projects a row augmented with a trailing 1.

    Components are partially whitened (divided by the fourth root of their variance) so that a few
    high-variance contrasts, such as old versus new code system, do not dominate.
    """
    count = max(gram[-1, -1], 1.0)
    mean = gram[-1, :-1] / count
    variances, eigenvectors = np.linalg.eigh(
        gram[:-1, :-1] / count - np.outer(mean, mean)
    )
    variances = variances[::-1][:num_components]
    eigenvectors = eigenvectors[:, ::-1][:, :num_components]
    signs = np.sign(
        eigenvectors[
            np.abs(eigenvectors).argmax(axis=0), np.arange(eigenvectors.shape[1])
        ]
    )
    scales = np.where(variances > 1e-9, np.maximum(variances, 1e-9) ** -0.25, 0.0)
    weights = eigenvectors * signs * scales
    return np.vstack([weights, -mean @ weights])
