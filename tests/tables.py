"""Helpers for building small test tables and data folders."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.schemas import LANDED_SCHEMAS

START = datetime(2024, 3, 10, 6, 58, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, which is two minutes before DST begins in New York."""
    return START + timedelta(seconds=seconds)


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from row tuples."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with a landed table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(LANDED_SCHEMAS[name]))


def land(data: Path, name: str, rows: Iterable[Mapping] | pa.Table) -> str:
    """Append a Parquet file to a table in the data folder and return the table's path."""
    table_dir = data / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_landing"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
        staging_path,
    )
    staging_path.rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(table_dir)


def make_data_folder(data: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data folder with the given rows and return its path. All other tables are written empty."""
    for name in LANDED_SCHEMAS:
        land(data, name, tables.get(name, []))
    return str(data)


def numbered(rows: Iterable[Mapping], first: int = 1) -> list[dict]:
    """Add sequential ``ingest_seq`` and ``arrived_at`` values to topic rows, defaulting to car 44 in session 1."""
    defaults = {"session_key": 1, "driver_number": 44}
    return [
        {**defaults, "ingest_seq": seq, "arrived_at": at(seq), **row}
        for seq, row in enumerate(rows, first)
    ]


def make_topic_record(topic: str, **fields) -> dict:
    """Create a topic record with ``fields`` as its JSON payload, defaulting to car 44 in session 1."""
    payload = {"session_key": 1, "driver_number": 44, **fields}
    return {
        "topic": topic,
        "payload": json.dumps(payload, default=lambda timestamp: timestamp.isoformat()),
    }


def split_into_batches(data: str, name: str, num_batches: int) -> list[pa.Table]:
    """Split a table into batches in arrival order, reversing the rows within each batch."""
    table = pq.read_table(Path(data, f"{name}.parquet"))
    arrival_column = table.schema.names[0]
    table = table.sort_by(arrival_column)
    bounds = [len(table) * i // num_batches for i in range(num_batches + 1)]
    return [
        table[start:end].sort_by([(arrival_column, "descending")])
        for start, end in zip(bounds, bounds[1:])
    ]


def new_database() -> str:
    """Return the JDBC URL of a new in-memory Derby database in the test JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
