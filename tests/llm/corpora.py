"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import make_dataframe

_SYLLABLES = [
    "ba",
    "ko",
    "ri",
    "tu",
    "mel",
    "san",
    "dor",
    "vi",
    "ne",
    "gü",
    "fa",
    "lo",
    "pe",
    "zu",
    "wé",
    "him",
]


def generate_words(
    seed: int, word_count: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    """Generate synthetic words. Different seeds produce sequences with almost no n-gram overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(word_count)
    ]


def generate_text(seed: int, word_count: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate one line of synthetic words."""
    return " ".join(generate_words(seed, word_count, syllables))


# Covers null, empty, blank and very long texts, null and duplicate IDs, a duplicate row, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\r\n"),
    (904, "12 345 !?"),
    (905, "\n".join(generate_text(5000 + line_index, 60) for line_index in range(400))),
    (906, "Ünï 🏁 中文 text\x00nul"),
    (907, generate_text(907, 30)),
    (907, generate_text(907, 30)),
    (907, generate_text(908, 30)),
    (None, generate_text(909, 30)),
    (None, None),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with each extra column set to its own name as a literal."""
    docs = make_dataframe(spark, "doc_id long, text string", rows)
    return docs.select("*", *(lit(name).alias(name) for name in extra_columns))


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` and return the rows as tuples."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB query against the given DataFrames, each registered under its keyword name."""
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(statement).to_arrow_table()
