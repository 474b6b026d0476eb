"""What the vector operators share: usable vectors and one row for identical ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column | str) -> Column:
    """Whether a vector has finite components, none of them null, and isn't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the usable rows whose length is the usual one."""
    vectors = embeddings.where(is_usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector"))
    usual = vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    return vectors.where(F.size("vector") == F.lit(usual))


def matrix(column: pa.ChunkedArray | pa.ListArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = len(column)
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks])
    return flat.reshape(rows, -1)
