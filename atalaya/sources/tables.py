"""Read input tables from Parquet or from their raw export formats.

A job's `source` is either a directory containing `<table>.parquet` for each table, or a mapping from
table names to one or more paths. Each path is a file, a directory or a glob such as `crawl/*/*.json`.
The format is inferred from the path's extension, falling back to that of the files it contains. Pass a
`CsvExport` instead of paths to also configure how line breaks and malformed records are handled.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lower,
    posexplode,
    split,
    transform_keys,
    unix_seconds,
    when,
)

from atalaya.functions.parsing import parse_iso_date
from atalaya.operators.joins import join_aggregate
from atalaya.operators.ranking import with_row_number
from atalaya.session import materialise, resolve_output_folder, configure_session, stage
from atalaya.sources.compaction import CompactedTable
from atalaya.sources.csv_exports import CsvExport
from atalaya.sources.files import Location
from atalaya.sources.schemas import TABLES, get_schema_ddl
from atalaya.sources.sinks import write_json_lines

logger = logging.getLogger(__name__)

Source = str | Mapping[str, str | Sequence[str] | CsvExport]

_SUFFIX = re.compile(r"\.(parquet|csv|jsonl|json|txt)(?:\.gz|\.bz2)?/?$")
_JSON_DOCUMENT_SEPARATOR = r"(?<=[}\]])\s*\n\s*(?=[{\[])"
_STORY_FILE = (
    "date string, pub_date string, url string, title string, content string,"
    " document_type string, title_embedding array<float>"
)


def get_table_paths(source: Source, table: str) -> list[str]:
    """Return the input paths for a table."""
    if not isinstance(source, Mapping):
        return [f"{source}/{table}.parquet"]
    if not source.get(table):
        raise ValueError(f"no path given for table {table}")
    paths = (
        source[table].paths if isinstance(source[table], CsvExport) else source[table]
    )
    return (
        [str(path) for path in paths]
        if isinstance(paths, list | tuple)
        else [str(paths)]
    )


def resolve_paths_and_format(
    spark: SparkSession, source: Source, table: str
) -> tuple[list[str], str]:
    """Return the table's paths and their file format, which must be the same for all paths."""

    def infer_format(path: str) -> str:
        suffix_match = _SUFFIX.search(path) or _SUFFIX.search(
            Location(spark, path).first_data_file() or ""
        )
        return suffix_match[1] if suffix_match else "parquet"

    paths = get_table_paths(source, table)
    formats = set(map(infer_format, paths))
    if len(formats) > 1:
        raise ValueError(
            f"the paths of {table} mix formats: {', '.join(sorted(formats))}"
        )
    return paths, formats.pop()


def require_disjoint_paths(
    spark: SparkSession, target: str, source: Source, table: str
) -> None:
    """Raise if `target` contains, equals or is nested under one of the table's input paths."""
    target_segments = Location(spark, target).uri.split("/")
    for path in get_table_paths(source, table):
        segment_pairs = zip(
            target_segments, Location(spark, path).uri.split("/"), strict=False
        )
        if all(
            name == pattern or fnmatchcase(name, pattern)
            for name, pattern in segment_pairs
        ):
            raise ValueError(f"writing to {target} would overwrite the input {path}")


def read_table(
    spark: SparkSession,
    source: Source,
    table: str,
    strict: bool = False,
    **type_overrides: str,
) -> DataFrame:
    """Read an input table with its declared schema. Corrupt records are quarantined, or fail the read if `strict`.

    Spark cannot prune the nested fields of an exploded array. To avoid reading unused fields from Parquet,
    pass a narrower type for that column in `type_overrides`.
    """
    configure_session(spark)
    paths, file_format = resolve_paths_and_format(spark, source, table)
    match file_format, table:
        case "parquet", _ if (
            len(paths) == 1 and (compacted := CompactedTable(spark, paths[0])).exists()
        ):
            return compacted.read()
        case "parquet", _:
            return spark.read.schema(get_schema_ddl(table, **type_overrides)).parquet(
                *paths
            )
        case "csv", _:
            export = (
                source[table]
                if isinstance(source[table], CsvExport)
                else CsvExport(paths)
            )
            return replace(export, paths=paths, strict=strict or export.strict).read(
                spark, table
            )
        case "txt", "qa_dump_lines":
            return read_numbered_lines(spark, paths)
        case "txt", "documents":
            return spark.read.text(paths).selectExpr(
                "monotonically_increasing_id() doc_id", "value text"
            )
        case "json" | "jsonl", "weather_raw":
            return read_weather_downloads(spark, paths)
        case "json", "news_docs":
            return _handle_corrupt_records(
                *read_story_files(spark, paths), table, strict
            ).drop("origin")
        case "json", "video_channels":
            return _handle_corrupt_records(
                *read_channel_files(spark, paths), table, strict
            )
        case "jsonl", _:
            return spark.read.schema(get_schema_ddl(table)).json(paths, mode="FAILFAST")
    raise ValueError(f"{table} cannot be read from {file_format} files")


def stream_table(
    spark: SparkSession, source: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet or JSON Lines files as they arrive in a single directory."""
    paths, file_format = resolve_paths_and_format(spark, source, table)
    if len(paths) != 1 or file_format not in ("parquet", "jsonl"):
        raise ValueError(
            f"a stream of {table} needs one path of Parquet or JSON-lines files"
        )
    reader = configure_session(spark).readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = Location(spark, paths[0])
    # The streaming file source only accepts directories and globs, so express a single file as a glob.
    folder, slash, name = location.path.rpartition("/")
    is_file = location.exists() and not location.is_folder()
    path = f"{folder}{slash}{{{name}}}" if is_file else location.path
    return (
        reader.parquet(path)
        if file_format == "parquet"
        else reader.json(path, mode="FAILFAST")
    )


def _handle_corrupt_records(
    valid_df: DataFrame, corrupt_df: DataFrame, table: str, strict: bool
) -> DataFrame:
    if n_corrupt := corrupt_df.count():
        if strict:
            raise ValueError(
                f"{n_corrupt} unreadable document(s) of {table}, as in {corrupt_df.first().file_path}"
            )
        path = (
            f"{resolve_output_folder(valid_df.sparkSession, None)}/{table}_unreadable"
        )
        write_json_lines(corrupt_df, path)
        logger.warning(
            "%d unreadable document(s) of %s are listed in %s", n_corrupt, table, path
        )
    return valid_df


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text lines with their file's `saved_at` and a `line_id` ordered by index in `paths`, file name and line."""
    lines_df = None
    for input_no, path in enumerate(paths):
        input_df = spark.read.text(path).selectExpr(
            "value AS line",
            "_metadata.file_modification_time AS saved_at",
            f"""struct({input_no} AS input_no, _metadata.file_path, _metadata.file_block_start,
                       monotonically_increasing_id() AS row_no) AS position""",
        )
        lines_df = input_df if lines_df is None else lines_df.unionByName(input_df)
    return with_row_number(lines_df, [], ["position"], "line_id").select(
        "line_id", "line", "saved_at"
    )


def _read_json_documents(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per top-level JSON value, with its `text`, `file_path`, `saved_at` and `position`.

    The `part-` files written by jobs have one value per line and may be large, so they are read line by line.
    Other files are read whole.
    """

    def read_documents(whole_text: bool) -> DataFrame:
        return (
            spark.read.text(list(paths), wholetext=whole_text)
            .where(f"startswith(_metadata.file_name, 'part-') != {whole_text}")
            .select(
                "_metadata",
                explode(split("value", _JSON_DOCUMENT_SEPARATOR)).alias("text"),
            )
            .selectExpr(
                "text",
                "_metadata.file_path",
                "_metadata.file_modification_time AS saved_at",
                "struct(_metadata.file_block_start, monotonically_increasing_id() AS row_no) AS position",
            )
        )

    return read_documents(True).unionByName(read_documents(False))


def read_weather_downloads(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read weather records from JSON objects or arrays, matching field names case-insensitively."""
    json_array = when(
        col("text").rlike(r"\A\s*\{"), expr("'[' || text || ']'")
    ).otherwise(col("text"))
    parsed = from_json(json_array, "array<map<string, string>>", {"mode": "FAILFAST"})
    records_df = (
        _read_json_documents(spark, paths)
        .select(
            "saved_at",
            "file_path",
            "position",
            posexplode(parsed).alias("entry_no", "raw"),
        )
        .withColumn("raw", transform_keys("raw", lambda name, _: lower(name)))
    )
    field_exprs = [
        f"raw['{name}'] AS {name}"
        for name in TABLES["weather_raw"]
        if name != "record_id"
    ]
    return _with_arrival_id(records_df, "record_id", "entry_no").selectExpr(
        "coalesce(try_cast(raw['record_id'] AS bigint), record_id) AS record_id",
        *field_exprs,
    )


def read_story_files(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid JSON stories and the `file_path` of each story missing a URL, date, title or content.

    `file_id` is only unique within a single read. `origin` (file modification time, file path and position
    in the file) is stable across reads and orders a story's versions from oldest to newest.
    """
    documents_df = stage(
        _read_json_documents(spark, paths)
        .select(
            "saved_at",
            "file_path",
            "position",
            inline(array(from_json("text", _STORY_FILE))),
        )
        .withColumn("folder", expr("split_part(file_path, '/', -2)"))
        .withColumn("pub_date", parse_iso_date(coalesce("pub_date", "date")))
    )
    is_valid = " AND ".join(
        f"{name} IS NOT NULL" for name in ("url", "pub_date", "title", "content")
    )
    stories_df = _with_arrival_id(documents_df.where(is_valid), "file_id")
    first_ids_df = stories_df.groupBy("file_path").agg(
        F.min("file_id").alias("first_id")
    )
    origin_expr = "struct(saved_at, file_path, file_id - first_id AS place) AS origin"
    return (
        join_aggregate(stories_df, first_ids_df, "file_path").selectExpr(
            *TABLES["news_docs"], origin_expr
        ),
        documents_df.where(f"NOT ({is_valid})").select("file_path"),
    )


def read_stories(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    """Read stories like `read_story_files`, from any format. For tabular input, `origin` uses only `file_id`."""
    paths, file_format = resolve_paths_and_format(spark, source, "news_docs")
    if file_format == "json":
        return read_story_files(configure_session(spark), paths)
    origin_expr = "struct(timestamp(NULL) AS saved_at, string(NULL) AS file_path, file_id AS place) AS origin"
    stories_df = read_table(spark, source, "news_docs").selectExpr("*", origin_expr)
    return stories_df, stories_df.limit(0).select("origin.file_path")


def read_channel_files(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Read channels from nested JSON and return the valid rows and the `file_path` of each corrupt record."""
    parsed = from_json(
        "text",
        f"{get_schema_ddl('video_channels')}, corrupt string",
        {"columnNameOfCorruptRecord": "corrupt"},
    )
    partition_topic = expr(
        "nullif(try_url_decode(regexp_extract(file_path, '/topic=([^/]+)/')), '')"
    )
    documents_df = _read_json_documents(spark, paths).select(
        "file_path", inline(array(parsed))
    )
    channels_df = materialise(
        documents_df.withColumn("topic", coalesce("topic", partition_topic))
    )
    is_valid = expr("corrupt IS NULL AND channel_id IS NOT NULL AND topic IS NOT NULL")
    return channels_df.where(is_valid).select(
        *TABLES["video_channels"]
    ), channels_df.where(~is_valid).select("file_path")


def _with_arrival_id(df: DataFrame, id_col: str, *tiebreak_cols: str) -> DataFrame:
    """Add a unique ID that increases with `saved_at`, so newer downloads sort last even across separate loads."""
    bucketed_df = df.withColumn("second", unix_seconds("saved_at"))
    numbered_df = with_row_number(
        bucketed_df,
        ["second"],
        ["saved_at", "file_path", "position", *tiebreak_cols],
        id_col,
    )
    return numbered_df.withColumn(id_col, expr(f"shiftleft(second, 31) + {id_col}"))
