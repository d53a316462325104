"""Small test corpora. All texts, names, numbers and keys in these tests are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SYLLABLES = "an be chi do él fu ga hön is jo ka lu mi ña or pa qué ro su te".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row id size count hash rank pos col words ids digest content position before kind length anchor
    label mentions candidates trials runs component first_id _route _range _place given_text
    dotted.name""".split()


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate lines of random synthetic words."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).rstrip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "ÉCOLE İstanbul 🤔\xa0wide\u3000space \x00 \ufeff e\u0301 日本語"),
    (6, generate_text(80, 6)),
    (6, generate_text(80, 6)),
    (7, generate_text(80, 6)),
    (7, generate_text(60, 7)),
    (None, generate_text(60, 7)),
    (None, None),
    (-(2**63), generate_text(30_000, 8)),
    (2**63 - 1, "la " * 3_000),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return make_df(spark, ddl, _rows_to_dicts(rows, ddl))


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and a map column, which Spark can neither compare nor hash."""
    return docs.select(
        "*",
        *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS],
        F.create_map().alias("tags"),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert df.select(
        [f"`{name}`" for name in CONFLICTING_COLUMNS]
    ).distinct().collect() == [tuple(CONFLICTING_COLUMNS)]


def write_corpus(
    output_dir: Path, documents: Iterable[tuple], labels=(), benchmark=()
) -> str:
    tables = {
        "documents": (
            documents,
            f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars bigint",
        ),
        "labels": (labels, LABELS_SCHEMA),
        "benchmark": (benchmark, BENCHMARK_SCHEMA),
    }
    for name, (rows, ddl) in tables.items():
        pq.write_table(
            make_arrow_table(ddl, _rows_to_dicts(rows, ddl)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def _rows_to_dicts(rows: Iterable[tuple], ddl: str) -> list[dict]:
    column_names = [column.split()[0] for column in ddl.split(", ")]
    return [dict(zip(column_names, row)) for row in rows]
