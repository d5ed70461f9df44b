"""Read and validate CSV exports without silently dropping records."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    struct,
    to_csv,
    when,
)

from atalaya.functions.columns import evaluate_once
from atalaya.functions.parsing import csv_fields
from atalaya.session import resolve_output_folder, stage
from atalaya.sources.schemas import TABLES
from atalaya.sources.sinks import write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvExport:
    """CSV file paths and read options for one table.

    By default each line is a record, so large files are splittable and an unbalanced quote invalidates only
    its own line. With `multi_line`, quoted fields may span lines; each file is then read by one task, and an
    unclosed quote fails the read. Records that don't match the schema also fail the read if `strict` is set.
    Otherwise they are counted and written with a rejection reason to `<quarantine>/<table>_rejected`.
    """

    paths: Sequence[str]
    strict: bool = False
    multi_line: bool = False
    quarantine: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        columns = TABLES[table]
        paths = list(map(str, self.paths))
        records = (
            _read_multiline_records(spark, paths, len(columns))
            if self.multi_line
            else _read_line_records(spark, paths)
        )
        validated = stage(_cast_and_validate(records, columns))
        rejected = validated.where("_reason IS NOT NULL").selectExpr(
            "_file file_path", "_reason reason", "_line line"
        )
        if n_rejected := rejected.count():
            if self.strict:
                example = rejected.first()
                raise ValueError(
                    f"{n_rejected} bad record(s) of {table}, as in {example.file_path}: {example.reason}"
                )
            quarantine_path = (
                f"{resolve_output_folder(spark, self.quarantine)}/{table}_rejected"
            )
            write_table(rejected, quarantine_path)
            logger.warning(
                "%d bad record(s) of %s were set aside in %s",
                n_rejected,
                table,
                quarantine_path,
            )
        return validated.where("_reason IS NULL").select(*columns)


def _read_line_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    lines = (
        spark.read.text(paths)
        .where("value != ''")
        .selectExpr("_metadata.file_path AS _file", "value AS _line")
    )
    return lines.select("*", evaluate_once(_fields=csv_fields(col("_line"))))


def _read_multiline_records(
    spark: SparkSession, paths: list[str], n_fields: int
) -> DataFrame:
    n_quotes = F.sum(regexp_count("value", lit('"'))).alias("n")
    if (
        unclosed := spark.read.text(paths)
        .groupBy("_metadata.file_path")
        .agg(n_quotes)
        .where("n % 2 = 1")
        .first()
    ):
        raise ValueError(f"a quote does not close in {unclosed.file_path}")
    field_names = [f"field_{i}" for i in range(n_fields)]
    records = spark.read.schema(
        ", ".join(f"{name} string" for name in [*field_names, "misfit"])
    ).csv(
        paths,
        multiLine=True,
        escape='"',
        unescapedQuoteHandling="RAISE_ERROR",
        columnNameOfCorruptRecord="misfit",
    )
    return records.select(
        col("_metadata.file_path").alias("_file"),
        coalesce("misfit", to_csv(struct(*field_names), {"escape": '"'})).alias(
            "_line"
        ),
        when(isnull("misfit"), array(*field_names))
        .otherwise(array(field_names[0]))
        .alias("_fields"),
    )


def _cast_and_validate(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Drop header rows, cast fields to their declared types and add `_reason`, which is null for valid records."""
    field_exprs = {
        name: f"nullif(get(_fields, {i}), '')" for i, name in enumerate(columns)
    }
    first_col, first_expr = next(iter(field_exprs.items()))
    is_header = f"regexp_replace(lower({first_expr}), '[_﻿]', '') <=> '{first_col.replace('_', '')}'"
    rejection_rules = {
        "quotes do not close": "_fields IS NULL",
        "wrong number of fields": f"size(_fields) != {len(columns)}",
        **{
            f"bad {name}": f"`{name}` IS NULL AND {expr} IS NOT NULL"
            for name, expr in field_exprs.items()
        },
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return (
        records.where(f"NOT ({is_header})")
        .selectExpr(
            "*",
            *(
                f"try_cast({field_exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in columns.items()
            ),
        )
        .selectExpr("*", f"CASE {when_clauses} END AS _reason")
        .select(
            *columns,
            "_file",
            "_reason",
            F.expr("IF(_reason IS NULL, NULL, _line) AS _line"),
        )
    )
