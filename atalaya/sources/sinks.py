"""Write results as tables, text, JSON and single-file reports. Reruns overwrite existing output."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws

from atalaya.sources.files import Location, OwnFolder

logger = logging.getLogger(__name__)

# Limit AQE coalescing when writing daily partitions: opening hundreds of files, even tiny ones, warrants all cores.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def _create_overwrite_writer(
    rows: DataFrame, folder_per: str | None = None, keep_others: bool = False
) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    return writer.partitionBy(folder_per) if folder_per else writer


def write_table(
    rows: DataFrame,
    path: str,
    cluster_by: Sequence[Column | str] = (),
    folder_per: str | None = None,
) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame backed by the written files.

    `cluster_by` applies a global sort so that lookups read few row groups. End it with a column that
    varies within a key, so a hot key is spread across several files instead of skewing one task.
    """
    _create_overwrite_writer(
        rows.orderBy(*cluster_by) if cluster_by else rows, folder_per
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_col: str,
    sort_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Write Parquet partitioned by `partition_col`, rebalancing to avoid small files and split large partitions.

    `keep_others` enables dynamic partition overwrite, which replaces only the partitions present in `rows`.
    """
    rebalanced = rows.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, *sort_by
    )
    _create_overwrite_writer(rebalanced, partition_col, keep_others).parquet(path)


def write_tab_separated(rows: DataFrame, path: str, *fields: Column | str) -> None:
    """Write one tab-separated line per row, preserving any sort order across files."""
    _create_overwrite_writer(rows.select(concat_ws("\t", *fields))).text(path)


def write_json_lines(rows: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write UTF-8 JSON Lines, optionally partitioned by the `folder_per` column."""
    _create_overwrite_writer(rows, folder_per).json(path)


def write_report(spark: SparkSession, path: str, **metrics) -> None:
    """Write a small set of named metrics to a single JSON file."""
    Location(spark, path).write_json(metrics)
    logger.info("report written to %s", path)


def write_csv_report(
    rows: DataFrame,
    path: str,
    sort_by: Sequence[Column | str] = (),
    one_file: bool = True,
) -> None:
    """Write uncompressed CSV with a header, as a single file or a directory of part files."""

    def write_csv(writer: DataFrameWriter, output_dir: str) -> None:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        writer.csv(
            output_dir,
            header=True,
            compression="none",
            escape='"',
            **whitespace_options,
        )

    _export(rows, path, write_csv, sort_by, one_file)


def write_gzip_parquet(rows: DataFrame, path: str, one_file: bool = True) -> None:
    """Write gzip-compressed Parquet, as a single file or a directory of part files."""
    _export(
        rows,
        path,
        lambda writer, output_dir: writer.parquet(output_dir, compression="gzip"),
        (),
        one_file,
    )


def _export(
    rows: DataFrame,
    path: str,
    write_fn: Callable[[DataFrameWriter, str], None],
    sort_by: Sequence[Column | str],
    one_file: bool,
) -> None:
    """Export `rows`, computing them in parallel. With `one_file`, the final write runs in a single executor task."""
    target = Location(rows.sparkSession, path)
    if target.is_folder():
        has_only_part_files = all(
            file.rpartition("/")[2].startswith("part-") for file in target.data_files()
        )
        if one_file or not has_only_part_files:
            raise ValueError(f"{path} is a folder that this report must not replace")
    if not one_file:
        write_fn(
            _create_overwrite_writer(rows.orderBy(*sort_by) if sort_by else rows), path
        )
        return
    single_partition_df = (
        rows.repartition(1).sortWithinPartitions(*sort_by)
        if sort_by
        else rows.repartition(1)
    )
    with OwnFolder(rows.sparkSession, target.parent, "_export") as staging_dir:
        write_fn(
            single_partition_df.write.option("maxRecordsPerFile", 0), staging_dir.path
        )
        [file] = staging_dir.data_files()
        Location(rows.sparkSession, file).publish_as(target)
