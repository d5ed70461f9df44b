"""Ingest the Q&A site's exports and maintain its tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from atalaya.operators.keys import require_unique, union_all
from atalaya.operators.sampling import bernoulli_sample
from atalaya.plans.community import dump, facts, graph, lookups, participation
from atalaya.plans.community.posts import answers, questions
from atalaya.session import materialise, resolve_output_folder, run_concurrently
from atalaya.sources.compaction import CompactedTable
from atalaya.sources.sinks import write_report, write_tab_separated, write_table
from atalaya.sources.stored import KeyedTable, Partitioning
from atalaya.sources.tables import Source, read_table, require_disjoint_paths

CORE_TABLES = ("qa_posts", "qa_users", "qa_comments", "qa_votes")


def dump_posts_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Ingest the posts text export into a typed table, keeping the latest version of each post.

    Writes `posts`, and `quarantine` with every invalid line and its rejection reason. With `strict`,
    an invalid line fails the job before the posts are written.
    """
    folder = resolve_output_folder(spark, output)
    validated_df = materialise(
        dump.validate_lines(read_table(spark, source, "qa_dump_lines"), dump.POST_SPEC)
    )
    rejected_df = write_table(
        dump.get_rejected_lines(validated_df), f"{folder}/quarantine"
    )
    if strict and (invalid_row := rejected_df.orderBy("line_id").first()):
        raise ValueError(f"line {invalid_row.line_id} is invalid: {invalid_row.reason}")
    return write_table(dump.get_latest_records(validated_df), f"{folder}/posts").select(
        *"id line_id post_type_id parent_id owner_user_id creation_date score tags title body".split()
    )


def dump_answer_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count answers per question directly from the text export. Writes `answer_counts` as text."""
    counts_df = materialise(
        dump.count_answer_lines(read_table(spark, source, "qa_dump_lines"))
    )
    write_tab_separated(
        counts_df,
        f"{resolve_output_folder(spark, output)}/answer_counts",
        "question_id",
        "n_answers",
    )
    return counts_df


def dump_question_authors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Enrich each exported question with its author's reputation and name. Writes `question_authors` as text."""
    authors_df = materialise(
        dump.question_authors(read_table(spark, source, "qa_dump_lines"))
    )
    path = f"{resolve_output_folder(spark, output)}/question_authors"
    write_tab_separated(authors_df, path, "question_id", "author_text")
    return authors_df


def user_profile_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert exported user records into the `users` table by id.

    The table is initialised from the snapshot, plus a stub for each unknown post owner. A record overwrites
    all of a user's values, including with nulls, unless a later version is already stored: one with a
    greater `line_id` or, for text files, one from a newer file. Invalid lines are written to `quarantine`.
    """
    folder = resolve_output_folder(spark, output)
    table = KeyedTable(
        spark,
        f"{folder}/users",
        Partitioning.by_id_range("id"),
        ["id"],
        ["saved_at", "line_id"],
    )
    null_version_cols = {
        "line_id": expr("bigint(NULL)"),
        "saved_at": expr("timestamp(NULL)"),
    }
    if not table.exists():
        posts_df, users_df = (
            read_table(spark, source, name) for name in ("qa_posts", "qa_users")
        )
        table.overwrite(
            graph.add_stub_users(posts_df, users_df).withColumns(null_version_cols)
        )
    lines_df = read_table(spark, source, "qa_dump_lines")
    if "saved_at" not in lines_df.columns:
        lines_df = lines_df.withColumn("saved_at", null_version_cols["saved_at"])
    validated_df = materialise(
        dump.validate_lines(lines_df, dump.USER_SPEC, "saved_at")
    )
    write_table(dump.get_rejected_lines(validated_df), f"{folder}/quarantine")
    table.upsert(
        graph.label_user_updates(
            dump.get_latest_records(validated_df, table.version), table.read()
        )
    )
    return table.read().selectExpr(
        "id AS user_id",
        "display_name",
        "reputation",
        "location",
        "creation_date",
        "origin",
    )


def qa_snapshot_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the site's four core tables and report the row count and time range of each.

    A null or duplicate id in any table fails the load before anything is overwritten.
    """
    folder = resolve_output_folder(spark, output)
    for name in CORE_TABLES:
        require_disjoint_paths(spark, f"{folder}/{name}", source, name)
    tables = {name: read_table(spark, source, name) for name in CORE_TABLES}
    run_concurrently(
        spark, *(partial(require_unique, df, "id", name) for name, df in tables.items())
    )
    stored_dfs = run_concurrently(
        spark,
        *(partial(write_table, tables[name], f"{folder}/{name}") for name in tables),
    )
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            "count(DISTINCT id) AS n_ids",
            "min(creation_date) AS first_created",
            "max(creation_date) AS last_created",
        )
        for name, df in zip(tables, stored_dfs, strict=True)
    )


def posts_table_compaction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table_name: str = "posts",
    z_order: bool = False,
) -> DataFrame:
    """Write the posts, then compact and cluster them by type and owner to improve data skipping.

    The table stays readable during the rewrite. It is registered as the temp view `table_name`, and other jobs
    can use its folder as their `qa_posts` input. The small files are removed. `compaction.json` reports the file
    counts before and after, and lists superseded versions from earlier runs, which readers may still be using.
    """
    folder = resolve_output_folder(spark, output)
    table = CompactedTable(spark, f"{folder}/{table_name}")
    require_disjoint_paths(spark, table.path, source, "qa_posts")
    table.load(read_table(spark, source, "qa_posts"))
    files_before = table.count_files()
    table.compact(["post_type_id", "owner_user_id"], unique="id", z_order=z_order)
    file_counts = {"files_before": files_before, "files_after": table.count_files()}
    write_report(
        spark, f"{folder}/compaction.json", **file_counts, superseded=table.superseded()
    )
    posts_df = table.read()
    posts_df.createOrReplaceTempView(table_name)
    return posts_df.select(
        *"id post_type_id owner_user_id parent_id creation_date score tags body".split()
    )


def posts_random_sample(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Draw a repeatable sample of posts for trial runs. Writes `qa_posts.parquet` with all columns."""
    path = f"{resolve_output_folder(spark, output)}/qa_posts.parquet"
    require_disjoint_paths(spark, path, source, "qa_posts")
    sample_df = bernoulli_sample(
        read_table(spark, source, "qa_posts"), "id", fraction, seed
    )
    return write_table(sample_df, path).select(
        "id", "post_type_id", "owner_user_id", "creation_date"
    )


def activity_fact_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one event fact table from questions, answers, comments, votes and sign-ups.

    Writes `facts`, and `dangling.json` with counts of the facts that reference an unknown user or post.
    """
    folder = resolve_output_folder(spark, output)
    posts_df, users_df, comments_df, votes_df = (
        read_table(spark, source, name) for name in CORE_TABLES
    )
    events_df = facts.build_event_facts(posts_df, comments_df, votes_df, users_df)
    stored_df, n_unknown_user, n_unknown_post = run_concurrently(
        spark,
        lambda: write_table(events_df, f"{folder}/facts"),
        lambda: facts.count_orphaned_facts(events_df, "user_id", users_df),
        lambda: facts.count_orphaned_facts(events_df, "post_id", posts_df),
    )
    write_report(
        spark,
        f"{folder}/dangling.json",
        n_unknown_user=n_unknown_user,
        n_unknown_post=n_unknown_post,
    )
    return stored_df.drop("fact_id")


def orphan_reference_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys that reference missing users or posts."""
    return facts.find_orphaned_keys(
        {name: read_table(spark, source, name) for name in CORE_TABLES}
    )


def answers_by_question_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write answers sorted by question, newest first, deduplicated by question and timestamp (last write wins).

    Writes `answers`, the companion table `questions`, and `answers_without_question`.
    """
    folder = resolve_output_folder(spark, output)
    posts_df = read_table(spark, source, "qa_posts")
    sort_cols = ["question_id", desc("creation_date")]
    stored_df, *_ = run_concurrently(
        spark,
        lambda: write_table(
            lookups.answers_by_question(posts_df), f"{folder}/answers", sort_cols
        ),
        lambda: write_table(
            questions(posts_df).drop("post_type_id", "parent_id"), f"{folder}/questions"
        ),
        lambda: write_table(
            answers(posts_df).where("parent_id IS NULL"),
            f"{folder}/answers_without_question",
        ),
    )
    return lookups.rank_answers_by_recency(stored_df)


def questions_with_user_names(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write questions with their author's name to `questions_by_user_name`, clustered for lookups by name."""
    enriched_df = lookups.get_questions_with_author_names(
        read_table(spark, source, "qa_posts"), read_table(spark, source, "qa_users")
    )
    path = f"{resolve_output_folder(spark, output)}/questions_by_user_name"
    return write_table(enriched_df, path, ["user_name", "question_id"])


def questions_by_author_view(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write `questions` with year and month columns, and refresh `questions_by_author` from it.

    `questions_by_author` is clustered by author and sorted chronologically.
    """
    folder = resolve_output_folder(spark, output)
    questions_df = questions(read_table(spark, source, "qa_posts")).drop(
        "post_type_id", "parent_id"
    )
    stored_df = write_table(
        lookups.with_calendar_columns(questions_df), f"{folder}/questions"
    )
    return write_table(
        lookups.build_author_histories(stored_df),
        f"{folder}/questions_by_author",
        ["owner_user_id", "place"],
    )


def user_daily_activity(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each user's daily question and answer counts to `user_activity`, most recent date first."""
    activity_df = participation.daily_activity(read_table(spark, source, "qa_posts"))
    path = f"{resolve_output_folder(spark, output)}/user_activity"
    return write_table(activity_df, path, ["user_id", desc("activity_date")])
