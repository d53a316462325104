"""Corpus table readers and helpers for passing input columns through operators."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tracelake import folders
from tracelake.functions.values import alias_columns

SMALL_BYTES_PER_CORE = 8 << 20
_INPUT_PREFIX = "given_"


@dataclass(frozen=True)
class Corpus:
    """A folder with ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table, with ``doc_id``, ``text`` and any other columns.

        A small table with fewer files than cores is repartitioned to use all cores.
        """
        df = self._read("documents")
        num_cores = self.spark.sparkContext.defaultParallelism
        if len(df.inputFiles()) >= num_cores:
            return df
        size_bytes = folders.size_in_bytes(self.spark, self._path("documents"))
        return (
            df.repartition(num_cores)
            if size_bytes < SMALL_BYTES_PER_CORE * num_cores
            else df
        )

    @property
    def benchmark(self) -> DataFrame:
        """The benchmark items (``item_id``, ``text``) that must be excluded from training data."""
        return self._read("benchmark")

    def labels(self, label_col: str) -> DataFrame:
        """Read ``doc_id`` and the 0/1 column ``label_col``, aliased as ``label``, from the labels table."""
        return self._read("labels").select("doc_id", F.col(label_col).alias("label"))

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with the empty string."""
    return F.coalesce(text, F.lit(""))


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the text, for keying results by content rather than by id."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def stash_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Prefix all input columns to avoid name collisions, and add ``working_cols``."""
    return df.select(
        *[_quoted_col(name).alias(_INPUT_PREFIX + name) for name in df.columns],
        *alias_columns(**working_cols),
    )


def get_stashed_column(name: str) -> Column:
    """Return a stashed input column by its original name."""
    return _quoted_col(_INPUT_PREFIX + name)


def restore_input_columns(
    df: DataFrame, *result_cols: str, **computed_cols: Column
) -> DataFrame:
    """Restore the stashed input columns and add the results, replacing input columns of the same name."""
    input_names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    columns = {
        name.lower(): get_stashed_column(name).alias(name) for name in input_names
    }
    columns |= {name: F.col(name) for name in (*result_cols, *computed_cols)}
    # In a single projection, a reference in a computed column could resolve to an input column of the same name.
    return df.withColumns(computed_cols).select(*columns.values())


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
