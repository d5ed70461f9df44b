"""Compaction and clustering for Parquet tables that remain readable during rewrites."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from atalaya.operators.layout import with_z_value
from atalaya.session import parallelism
from atalaya.sources.files import Location, OwnFolder

TARGET_FILE_BYTES = 256 << 20
MIN_FILE_BYTES = 8 << 20


class CompactedTable:
    """A versioned table. Each write goes to a new directory and is committed by updating a pointer file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._pointer = Location(spark, f"{path}/_current.json")
        self._own: OwnFolder | None = None

    def exists(self) -> bool:
        return Location(self.spark, self.path).is_folder() and self._pointer.exists()

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self._pointer.read_json()["schema"])
        return self.spark.read.schema(schema).parquet(self._current().path)

    def count_files(self) -> int:
        return len(self._current().data_files())

    def superseded(self) -> list[str]:
        """List version directories left by earlier runs. They can be expired once no reader uses them."""
        return [
            path
            for path in Location(self.spark, self.path).data_files()
            if path != self._current().uri
        ]

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with `df` without repartitioning."""
        self._publish(df, "version=loaded")

    def compact(
        self,
        cluster_by: Sequence[str],
        unique: str,
        z_order: bool = False,
        file_bytes: int | None = None,
    ) -> None:
        """Rewrite the table as evenly sized files, range-partitioned on `cluster_by`.

        A linear sort suits a low-cardinality leading column; `z_order` supports filters on any of several
        numeric columns equally. The `unique` column is a tiebreaker that spreads a hot key across files.
        """
        total_bytes = self._current().size()
        bytes_per_core = max(MIN_FILE_BYTES, total_bytes // parallelism(self.spark))
        n_files = max(
            1,
            math.ceil(
                total_bytes / (file_bytes or min(TARGET_FILE_BYTES, bytes_per_core))
            ),
        )
        df, sort_cols = self.read(), [*cluster_by, unique]
        if z_order:
            df = with_z_value(df, cluster_by, "_z")
            sort_cols = [col("_z"), *sort_cols]
        clustered = (
            df.repartitionByRange(n_files, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("_z")
        )
        self._publish(clustered, "version=compacted")

    def _publish(self, df: DataFrame, prefix: str) -> None:
        """Write and commit a new version, then delete the previous one if this instance wrote it."""
        version_dir = OwnFolder(self.spark, self.path, prefix)
        df.write.parquet(version_dir.path)
        self._pointer.write_json(
            {"folder": version_dir.name, "schema": df.schema.jsonValue()}
        )
        if self._own:
            self._own.remove()
        self._own = version_dir

    def _current(self) -> Location:
        return Location(
            self.spark, f"{self.path}/{self._pointer.read_json()['folder']}"
        )
