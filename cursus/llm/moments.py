"""Second moments of vectors, aggregated over a DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.llm.batches import as_matrix


def compute_gram_matrices(
    df: DataFrame,
    label: Column,
    vector: Column,
    dim: int,
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix `X.T @ X` of each label's vectors, after applying `prepare`.

    Labels must be low-cardinality integers. Partial sums are computed per partition and aggregated element-wise by
    Spark, so only one matrix per label is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            labels = batch["label"].to_numpy()
            vectors = prepare(as_matrix(batch["vector"], dim))
            for label_id in np.unique(labels):
                label_vectors = vectors[labels == label_id]
                totals[label_id] += label_vectors.T @ label_vectors
        for label_id, total in totals.items():
            yield pa.record_batch(
                {
                    "label": np.full(dim**2, label_id),
                    "cell": np.arange(dim**2),
                    "sum": total.ravel(),
                }
            )

    inputs = df.select(label.cast("long").alias("label"), vector.alias("vector"))
    cells = inputs.mapInArrow(
        sum_partition, "label bigint, cell bigint, sum double"
    ).groupBy("label", "cell")
    cell_sums = (
        cells.agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by([("label", "ascending"), ("cell", "ascending")])
    )
    return dict(
        zip(
            cell_sums["label"].unique().to_pylist(),
            cell_sums["sum"].to_numpy().reshape(-1, dim, dim),
        )
    )
