"""Partitioned Parquet tables with merge and upsert support.

A merge rewrites only the affected partitions. New rows are staged and recorded in the table metadata
before any partition is overwritten. Readers load pending partitions from staging and never write; an
interrupted merge is completed by the next one. The files are plain Hive-style Parquet that any tool
can read. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct
from pyspark.sql.types import StructType

from atalaya.operators.keys import get_latest_per_key, union_all
from atalaya.session import materialise
from atalaya.sources.files import Location, OwnFolder
from atalaya.sources.sinks import write_partitioned, write_table

_TIME_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}


class Partitioning(NamedTuple):
    """A partition spec: the partition column, the non-null SQL expression that derives it, and its source column."""

    column: str
    expression: str
    source: str | None = None

    @classmethod
    def by_time(cls, time_col: str, unit: str) -> "Partitioning":
        """Partition by year, month or day. Finer granularity reduces the data rewritten per merge."""
        if unit not in _TIME_FORMATS:
            raise ValueError(
                f"the unit must be one of {', '.join(_TIME_FORMATS)}, not {unit!r}"
            )
        return cls(unit, f"date_format({time_col}, '{_TIME_FORMATS[unit]}')", time_col)

    @classmethod
    def by_id_range(
        cls, key: str, ids_per_range: int = 1_000_000, n_partitions: int = 1024
    ) -> "Partitioning":
        """Partition by ID range, modulo `n_partitions` to bound the partition count."""
        return cls(
            "id_range", f"int(pmod({key} DIV {ids_per_range}, {n_partitions}))", key
        )

    @classmethod
    def by_hash(cls, key: str, n_buckets: int) -> "Partitioning":
        """Hash-partition unordered keys. A key's bucket is stable, so a merge reads only the buckets for its keys."""
        return cls("bucket", f"int(pmod(xxhash64({key}), {n_buckets}))", key)


class Rewrite(NamedTuple):
    """The full replacement data for the listed partitions, or for the whole table if `partitions` is None.

    `changed` holds the rows that the rewrite inserts or deletes.
    """

    rows: DataFrame
    partitions: list[str] | None
    changed: DataFrame


@dataclass
class StoredTable:
    """A table that supports overwriting individual partitions or groups of rows."""

    spark: SparkSession
    path: str
    partitioning: Partitioning
    keys: Sequence[str]

    def exists(self) -> bool:
        return self._note.exists()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, dropping the derived partition column."""
        metadata = self._open()
        partition = col(self.partitioning.column).cast("string")
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        df = reader.parquet(self.path)
        if "staged" in metadata:
            df = df.where(~partition.isin(metadata["partitions"])).unionByName(
                reader.parquet(self._staged_rows(metadata))
            )
        if partitions is not None:
            df = df.where(partition.isin(list(partitions)))
        return df.drop(self.partitioning.column)

    def overwrite(self, rows: DataFrame) -> None:
        """Create or fully overwrite the table. `rows` must not be derived from this table."""
        rows = self._with_partition(rows)
        write_partitioned(rows, self.path, self.partitioning.column, self.keys)
        self._write_note(rows.schema)

    def apply(self, rewrite: Rewrite) -> None:
        """Overwrite partitions with rows that may be derived from those same partitions."""
        if rewrite.partitions is None:
            self.overwrite(rewrite.rows)
        elif rewrite.partitions:
            self._finish_merge()
            df = self._with_partition(rewrite.rows)
            staging_dir = OwnFolder(self.spark, self.path, "_staged")
            df.write.parquet(f"{staging_dir.path}/rows")
            self._write_note(
                df.schema, staged=staging_dir.name, partitions=rewrite.partitions
            )
            self._finish_merge()
            staging_dir.remove()

    def replace_groups(self, rows: DataFrame, group_keys: DataFrame) -> None:
        """Delete existing rows that match `group_keys` on all of its columns, and insert `rows`."""
        if not self.exists():
            self.overwrite(rows)
            return
        changed = rows.unionByName(self._matching(group_keys))
        affected_partitions = self._partitions_of(changed)
        unchanged = self.read(affected_partitions).join(
            group_keys, group_keys.columns, "left_anti"
        )
        self.apply(Rewrite(rows.unionByName(unchanged), affected_partitions, changed))

    @property
    def _note(self) -> Location:
        return Location(self.spark, f"{self.path}/_table.json")

    def _open(self) -> dict:
        metadata = self._note.read_json()
        if metadata is None:
            raise FileNotFoundError(f"no table at {self.path}")
        if tuple(metadata["partitioning"][:2]) != self.partitioning[:2]:
            raise ValueError(
                f"the table at {self.path} is partitioned by {metadata['partitioning'][1]}"
            )
        return metadata

    def _staged_rows(self, metadata: dict) -> str:
        return f"{self.path}/{metadata['staged']}/rows"

    def _write_note(self, schema: StructType, **pending_merge) -> None:
        self._note.write_json(
            {
                "schema": schema.jsonValue(),
                "partitioning": self.partitioning,
                **pending_merge,
            }
        )

    def _matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with `keys_df`, pruning partitions and row groups that cannot contain a match."""
        key = keys_df.columns[0]
        low, high = keys_df.agg(F.min(key), F.max(key)).first()
        partitions = (
            self._partitions_of(keys_df)
            if self.partitioning.source in keys_df.columns
            else None
        )
        return (
            self.read(partitions)
            .where(col(key).between(low, high))
            .join(keys_df, keys_df.columns, "left_semi")
        )

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.partitioning.column, expr(self.partitioning.expression)
        )

    def _partition_name(self) -> Column:
        return expr(self.partitioning.expression).cast("string")

    def _partitions_of(
        self, rows: DataFrame, *extra_partition_cols: Column
    ) -> list[str]:
        values_df = (
            rows.select(explode(array(self._partition_name(), *extra_partition_cols)))
            .dropna()
            .distinct()
        )
        return sorted(value for (value,) in values_df.collect())

    def _finish_merge(self) -> None:
        """Complete any pending merge by writing its staged rows to their partitions."""
        if "staged" not in (metadata := self._open()):
            return
        column = self.partitioning.column
        schema = StructType.fromJson(metadata["schema"])
        partitions = metadata["partitions"]
        staged_df = self.spark.read.schema(schema).parquet(self._staged_rows(metadata))
        write_partitioned(staged_df, self.path, column, self.keys, keep_others=True)
        for empty_partition in set(partitions).difference(
            self._partitions_of(staged_df)
        ):
            write_table(
                staged_df.drop(column).limit(0),
                f"{self.path}/{column}={quote(empty_partition, safe='')}",
            )
        self._write_note(schema)


@dataclass
class KeyedTable(StoredTable):
    """A table that keeps only the row with the highest `version` for each key.

    The result is independent of how the input is batched. Upserts are idempotent: replaying a batch writes nothing.
    """

    version: Sequence[str]

    def upsert(self, rows: DataFrame) -> None:
        self.apply(self.plan_upsert(rows))

    def plan_upsert(self, rows: DataFrame) -> Rewrite:
        """Plan the upsert of `rows` without applying it, so that dependent tables can be updated first."""
        incoming = get_latest_per_key(rows, self.keys, self.version)
        if not self.exists():
            return Rewrite(incoming, None, incoming)
        incoming = materialise(incoming)
        keys = list(self.keys)
        version = struct(*self.version)
        existing = self._matching(incoming.select(*keys)).select(
            *keys,
            version.alias("_held_version"),
            self._partition_name().alias("_held_in"),
        )
        is_newer = coalesce(version > col("_held_version"), lit(True))
        updates = materialise(incoming.join(existing, keys, "left").where(is_newer))
        partitions = self._partitions_of(updates, col("_held_in"))
        upserted = updates.select(*incoming.columns)
        unchanged, replaced = (
            self.read(partitions).join(updates, keys, how)
            for how in ("left_anti", "left_semi")
        )
        return Rewrite(
            upserted.unionByName(unchanged), partitions, upserted.unionByName(replaced)
        )

    def groups_after_upsert(
        self, rows: DataFrame, group: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the keys of groups that upserting `rows` may affect, and all their rows after the upsert."""
        incoming = get_latest_per_key(rows, self.keys, self.version)
        if not self.exists():
            return incoming.select(group).dropna().distinct(), incoming
        incoming = materialise(incoming)
        existing = self._matching(incoming.select(*self.keys))
        affected_groups = materialise(
            incoming.unionByName(existing).select(group).dropna().distinct()
        )
        candidates = union_all(
            [incoming, existing, self.read().join(affected_groups, group, "left_semi")]
        )
        return affected_groups, get_latest_per_key(candidates, self.keys, self.version)
