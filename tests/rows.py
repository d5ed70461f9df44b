"""Build small input tables and read outputs back."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atalaya.sources.schemas import get_schema_ddl


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the table's schema, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(get_schema_ddl(table)))
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_text_lines(folder: Path) -> list[str]:
    """Read the lines of all part files under a folder, in file path order."""
    return [
        line
        for part in sorted(folder.rglob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


def read_json_lines(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_text_lines(folder)]


def report(path: Path) -> dict:
    return json.loads(path.read_text())


def make_question(
    post_id, owner=None, tags=None, when="2024-01-02", **overrides
) -> dict:
    return {
        "id": post_id,
        "post_type_id": 1,
        "owner_user_id": owner,
        "tags": tags,
        "creation_date": at(when),
        **overrides,
    }


def answer(post_id, parent_id, owner=None, when="2024-01-03", **overrides) -> dict:
    return make_question(
        post_id, owner, None, when, parent_id=parent_id, **overrides
    ) | {"post_type_id": 2}


def user(user_id, name=None, when="2023-01-01") -> dict:
    return {"id": user_id, "display_name": name, "creation_date": at(when)}


def make_article(
    file_id, title="t", content="", url=None, day="2025-12-20", vector=None
) -> dict:
    return {
        "file_id": file_id,
        "folder": "rss",
        "url": url or f"https://news.example/{file_id}",
        "pub_date": at(day).date(),
        "title": title,
        "content": content,
        "title_embedding": vector and [*vector, *[0.0] * (16 - len(vector))],
    }


def reading(record_id, day, station="9001", **overrides) -> dict:
    station_fields = {
        "indicativo": station,
        "nombre": "n",
        "provincia": "p",
        "altitud": "7",
    }
    return {"record_id": record_id, "fecha": day, **station_fields, **overrides}


def trip(
    report_id,
    trip_id,
    when="2024-01-01T08:00",
    late=0.0,
    minutes=30,
    line=1,
    **overrides,
) -> dict:
    """Build a trip report with an arrival delay of `late` minutes. If `late` is None, the actual arrival is null."""
    planned_arrival = at(when) + timedelta(minutes=minutes)
    return {
        "report_id": report_id,
        "trip_id": trip_id,
        "reported_at": planned_arrival,
        "line_id": line,
        "itinerary_id": line,
        "planned_departure": at(when),
        "planned_arrival": planned_arrival,
        "operated": True,
        "actual_departure": at(when),
        "actual_arrival": (
            None if late is None else planned_arrival + timedelta(minutes=late)
        ),
        **overrides,
    }


def make_stock_movement(
    move_id, when, quantity=1, part=1, workshop=1, cost=None, **overrides
) -> dict:
    stock_fields = {
        "part_id": part,
        "workshop_id": workshop,
        "unit_cost": cost and Decimal(cost),
    }
    return {
        "move_id": move_id,
        "moved_at": at(when),
        "quantity": quantity,
        **stock_fields,
        **overrides,
    }
