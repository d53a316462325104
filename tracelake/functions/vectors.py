"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelake.functions.values import is_finite, let

EMBEDDING_SIZE = 32


def is_valid_embedding(embedding: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Return whether an embedding is a non-zero vector of exactly ``size`` finite values."""
    max_abs = F.greatest(F.abs(F.array_max(embedding)), F.abs(F.array_min(embedding)))
    is_complete = (F.size(embedding) == size) & F.forall(embedding, F.isnotnull)
    return F.coalesce(is_complete & is_finite(max_abs) & (max_abs > 0), F.lit(False))


def unit_vector(embedding: Column) -> Column:
    """L2-normalise a valid embedding in double precision."""
    values = embedding.cast("array<double>")
    return let(
        _l2_norm(values), lambda norm: F.transform(values, lambda value: value / norm)
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors."""
    return _l2_norm(F.zip_with(left, right, lambda a, b: a - b))


def mean_vector(vector_col: str, size: int) -> Column:
    """Aggregate a column of vectors to their element-wise mean."""
    values = F.col(vector_col)
    return F.array(*[F.avg(values[dim]) for dim in range(size)])


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value * value)
    )
