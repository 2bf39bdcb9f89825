"""Choosing and reading vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has the usual length and only finite numbers.

    The usual length is the most frequent one, the shorter of two as frequent.
    Null and empty vectors and those with a null or non-finite component go.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = df.where(v.isNotNull() & (F.size(v) > 0) & finite)
    width = kept.agg(F.mode(F.size(v), deterministic=True)).first()[0]
    return kept.where(F.size(v) == F.lit(width))


def whole(vector_col: str, scale: int, shift: int = 0) -> Column:
    """Every component x as the whole number floor(scale * x) + shift."""
    return F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale) + F.lit(shift).cast("long"))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
