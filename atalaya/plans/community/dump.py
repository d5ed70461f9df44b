"""Parse the site's text export: one CSV record per line, prefixed `P|` for a post or `U|` for a user."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from atalaya.functions.columns import evaluate_once
from atalaya.functions.parsing import csv_fields, parse_export_timestamp, integer
from atalaya.operators.joins import join_aggregate
from atalaya.operators.keys import get_latest_per_key
from atalaya.plans.community.posts import answer_counts, questions
from atalaya.sources.schemas import TABLES


class RecordSpec(NamedTuple):
    """The line prefix, schema and required columns of a record type."""

    prefix: str
    columns: dict[str, str]
    required: tuple[str, ...]

    def text(self, column: str) -> str:
        """Return the SQL expression for a column's raw CSV field."""
        return f"get(fields, {list(self.columns).index(column)})"

    def value(self, column: str) -> Column:
        """Return a column's typed value, or null if the field is empty or cannot be parsed."""
        sql_type = self.columns[column]
        if sql_type == "string":
            return expr(f"nullif({self.text(column)}, '')")
        raw_value = expr(self.text(column))
        return (
            parse_export_timestamp(raw_value)
            if sql_type == "timestamp"
            else integer(raw_value, sql_type)
        )

    def values(self, *columns: str) -> Column:
        return evaluate_once(**{column: self.value(column) for column in columns})


POST_SPEC = RecordSpec(
    "P|", TABLES["qa_posts"], ("id", "post_type_id", "creation_date")
)
USER_SPEC = RecordSpec("U|", TABLES["qa_users"], ("id", "creation_date"))


def _parse_fields(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    record = expr(f"substring(line, {len(spec.prefix) + 1})")
    return lines.where(col("line").startswith(spec.prefix)).select(
        "*", evaluate_once(fields=csv_fields(record))
    )


def _parse_complete_lines(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    return _parse_fields(lines, spec).where(f"size(fields) = {len(spec.columns)}")


def validate_lines(
    lines: DataFrame, spec: RecordSpec, *passthrough_columns: str
) -> DataFrame:
    """Parse and validate the lines of one record type, skipping headers. `reason` is null for valid lines."""
    error_checks = [
        ("fields IS NULL", "quotes do not close"),
        (f"size(fields) != {len(spec.columns)}", "wrong number of fields"),
        *(
            (f"{spec.text(column)} = ''", f"missing {column}")
            for column in spec.required
        ),
        *(
            (f"{column} IS NULL AND {spec.text(column)} != ''", f"bad {column}")
            for column, sql_type in spec.columns.items()
            if sql_type != "string"
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{message}'" for condition, message in error_checks
    )
    return (
        _parse_fields(lines.where(~col("line").startswith(f"{spec.prefix}Id,")), spec)
        .select("*", spec.values(*spec.columns))
        .withColumn("reason", expr(f"CASE {when_clauses} END"))
        .selectExpr(
            *spec.columns,
            "line_id",
            *passthrough_columns,
            "reason",
            "IF(reason IS NULL, NULL, line) AS line",
        )
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw text and rejection reason of each invalid line from `validate_lines`."""
    return validated_lines.where("reason IS NOT NULL").select(
        "line_id", "reason", "line"
    )


def get_latest_records(
    validated_lines: DataFrame, order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return the latest valid record for each id, as ordered by `order_by`."""
    return get_latest_per_key(
        validated_lines.where("reason IS NULL").drop("reason", "line"), ["id"], order_by
    )


def count_answer_lines(lines: DataFrame) -> DataFrame:
    """Count answer lines per parent, including duplicates. Only the post type and parent id are read."""
    return answer_counts(
        _parse_complete_lines(lines, POST_SPEC).select(
            POST_SPEC.values("post_type_id", "parent_id")
        )
    )


def question_authors(lines: DataFrame) -> DataFrame:
    """Join each question line to `(reputation,name)` from its author's latest user line."""
    posts = _parse_complete_lines(lines, POST_SPEC).select(
        "line_id", POST_SPEC.values("id", "post_type_id", "owner_user_id")
    )
    question_lines = (
        questions(posts)
        .selectExpr("line_id", "id AS question_id", "owner_user_id AS user_id")
        .dropna()
    )
    author_text_sql = f"concat('(', {USER_SPEC.text('reputation')}, ',', {USER_SPEC.text('display_name')}, ')')"
    user_lines = _parse_complete_lines(lines, USER_SPEC).select(
        "line_id",
        USER_SPEC.value("id").alias("user_id"),
        expr(author_text_sql).alias("author_text"),
    )
    authors = get_latest_per_key(user_lines, ["user_id"], ["line_id"]).drop("line_id")
    return join_aggregate(question_lines, authors, "user_id").select(
        *question_lines.columns, "author_text"
    )
