"""Count, ranking and response time reports for the Q&A site.

Single-file reports use one task for the final write. Set `one_file=False` to write a directory of
part files in parallel at the same path.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, expr

from atalaya.plans.community import facts, lookups, participation, posts, reports, waits
from atalaya.plans.community import tags as tag_plans
from atalaya.session import (
    materialise,
    resolve_output_folder,
    configure_session,
    run_concurrently,
)
from atalaya.sources.files import Location
from atalaya.sources.sinks import (
    write_csv_report,
    write_gzip_parquet,
    write_report,
    write_tab_separated,
    write_table,
)
from atalaya.sources.tables import Source, read_table, require_disjoint_paths

ANSWERS_FILE = "answers.parquet"
QUESTIONS_FILE = "questions.parquet"


def _read_posts_and_users(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "qa_posts"), read_table(spark, source, "qa_users")


def answer_counts_ordered(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rank answered questions by descending answer count. Writes `answer_counts` as sorted text."""
    ranked = posts.rank_by_answer_count(read_table(spark, source, "qa_posts"))
    path = f"{resolve_output_folder(spark, output)}/answer_counts"
    write_tab_separated(
        ranked.orderBy(desc("n_answers"), "question_id"),
        path,
        "question_id",
        "n_answers",
    )
    return ranked


def top_answered_questions(
    spark: SparkSession, source: Source, output: str | None = None, *, k: int = 20
) -> DataFrame:
    """Find the `k` questions with the most answers. Writes `top_questions` as text, in rank order."""
    top_questions = materialise(
        posts.get_most_answered(read_table(spark, source, "qa_posts"), k)
    )
    path = f"{resolve_output_folder(spark, output)}/top_questions"
    write_tab_separated(
        top_questions.orderBy("place"), path, "question_id", "n_answers"
    )
    return top_questions


def answer_count_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reconcile stored and actual answer counts for each answered question. Writes totals to `audit.json`."""
    audit = materialise(
        posts.audit_answer_counts(read_table(spark, source, "qa_posts"))
    )
    totals = audit.selectExpr(
        "count(*) AS n_checked", "count_if(NOT is_consistent) AS n_mismatched"
    ).first()
    write_report(
        spark, f"{resolve_output_folder(spark, output)}/audit.json", **totals.asDict()
    )
    return audit


def questions_by_tag_year(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count questions per year and tag. Writes `tag_years` as text lines of `(year,tag)` and the count."""
    counts = materialise(
        tag_plans.count_tags_by_year(read_table(spark, source, "qa_posts"))
    )
    key = expr("concat('(', ask_year, ',', tag, ')')")
    write_tab_separated(
        counts, f"{resolve_output_folder(spark, output)}/tag_years", key, "n_questions"
    )
    return counts


def tag_catalogue(
    spark: SparkSession, source: Source, *, min_questions: int = 1
) -> DataFrame:
    """Return the question count for each tag used on at least `min_questions` questions."""
    return tag_plans.count_questions_by_tag(
        read_table(spark, source, "qa_posts")
    ).where(col("n_questions") >= min_questions)


def tag_pattern_count(
    spark: SparkSession, source: Source, *, pattern: str = r"java|c\+\+"
) -> DataFrame:
    """Count occurrences of tags that fully match a regex, and questions with at least one such tag."""
    return tag_plans.count_matching_tags(read_table(spark, source, "qa_posts"), pattern)


def tag_cooccurrence(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count tag co-occurrences in questions. Writes `tag_pairs` as text lines of `a,b` and the count."""
    pairs = materialise(
        tag_plans.count_tag_pairs(read_table(spark, source, "qa_posts"))
    )
    key = concat_ws(",", "tag_a", "tag_b")
    write_tab_separated(
        pairs, f"{resolve_output_folder(spark, output)}/tag_pairs", key, "n_questions"
    )
    return pairs


def tag_monthly_activity(
    spark: SparkSession, source: Source, *, answer_weight: float = 0.5
) -> DataFrame:
    """Compute each tag's monthly activity from questions and their answers, and its monthly change."""
    return tag_plans.monthly_activity(
        read_table(spark, source, "qa_posts"), answer_weight
    )


def tag_trend_classes(
    spark: SparkSession, source: Source, output: str | None = None, *, n_months: int = 6
) -> DataFrame:
    """Classify each tag's recent activity as growing, declining or stable. Writes `tag_trends` as text."""
    trends = materialise(
        tag_plans.classify_trends(tag_monthly_activity(spark, source), n_months)
    )
    path = f"{resolve_output_folder(spark, output)}/tag_trends"
    write_tab_separated(trends, path, "tag", "trend", "mean_text", "n_months")
    return trends


def user_tag_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count how often each question author used each tag. Writes the `user_tags` table."""
    profiles = tag_plans.build_user_profiles(read_table(spark, source, "qa_posts"))
    return write_table(profiles, f"{resolve_output_folder(spark, output)}/user_tags")


def tag_user_lists(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the question count and the list of question authors for each tag.

    The `tag_users` table stores the lists in segments of bounded length. Segments are merged only in
    the returned DataFrame, so filtering it by tag skips the merge for all other tags.
    """
    segments = tag_plans.build_user_list_segments(read_table(spark, source, "qa_posts"))
    return tag_plans.merge_user_list_segments(
        write_table(
            segments,
            f"{resolve_output_folder(spark, output)}/tag_users",
            ["tag", "segment"],
        )
    )


def tag_user_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    ids_per_segment: int = tag_plans.IDS_PER_SEGMENT,
) -> DataFrame:
    """Split each tag's question authors into bounded segments, for lists too large for a single row.

    Writes the `tag_user_segments` table, clustered by tag.
    """
    segments = tag_plans.build_user_list_segments(
        read_table(spark, source, "qa_posts"), ids_per_segment
    )
    return write_table(
        segments,
        f"{resolve_output_folder(spark, output)}/tag_user_segments",
        ["tag", "segment"],
    )


def question_summary_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    answers_path: str | None = None,
    questions_path: str | None = None,
    one_file: bool = True,
) -> DataFrame:
    """Build two per-question tables for the yearly reports: answer count and score, and owner and year.

    By default each is a single gzip Parquet file in `output`: `answers.parquet` and `questions.parquet`.
    """
    folder = resolve_output_folder(spark, output)
    answers_path = answers_path or f"{folder}/{ANSWERS_FILE}"
    questions_path = questions_path or f"{folder}/{QUESTIONS_FILE}"
    if Location(spark, answers_path).uri == Location(spark, questions_path).uri:
        raise ValueError(
            "the answers table and the questions table need different paths"
        )
    for path in (answers_path, questions_path):
        require_disjoint_paths(spark, path, source, "qa_posts")
    summaries = materialise(
        posts.summarise_questions(read_table(spark, source, "qa_posts"))
    )
    totals = summaries.select("question_id", "n_answers", "score_total")
    owners = summaries.select("question_id", "owner_user_id", "ask_year")
    run_concurrently(
        spark,
        lambda: write_gzip_parquet(totals, answers_path, one_file),
        lambda: write_gzip_parquet(owners, questions_path, one_file),
    )
    return summaries


def _get_or_create_summary_tables(
    spark: SparkSession, source: Source, folder: str | None
) -> tuple[DataFrame, DataFrame]:
    """Read the `question_summary_tables` output, first writing it as part files if `folder` is None."""
    if folder is None:
        folder = resolve_output_folder(spark, None)
        question_summary_tables(spark, source, folder, one_file=False)
    questions_reader = spark.read.schema(
        "question_id bigint, owner_user_id bigint, ask_year string"
    )
    answers_reader = spark.read.schema(
        "question_id bigint, n_answers bigint, score_total bigint"
    )
    return questions_reader.parquet(
        f"{folder}/{QUESTIONS_FILE}"
    ), answers_reader.parquet(f"{folder}/{ANSWERS_FILE}")


def user_year_question_stats(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    one_file: bool = True,
) -> DataFrame:
    """Report question, answer and comment counts per user name and year, using the site's stored counters.

    Writes `user_year_stats.csv`.
    """
    stats = materialise(
        reports.stored_counters_by_name(*_read_posts_and_users(spark, source))
    )
    write_csv_report(
        stats,
        f"{resolve_output_folder(spark, output)}/user_year_stats.csv",
        one_file=one_file,
    )
    return stats


def user_year_comment_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    one_file: bool = True,
) -> DataFrame:
    """Report the actual answer and comment counts on each user's questions, per year.

    Writes `user_year_report.csv`, sorted by `max_answers` descending. Any malformed record fails the job.
    """
    inputs = (
        read_table(spark, source, table, strict=True)
        for table in ("qa_posts", "qa_users", "qa_comments")
    )
    report = materialise(reports.actual_counts_by_user(*inputs))
    sort_keys = [desc("max_answers"), "user_name", "ask_year", "user_id"]
    write_csv_report(
        report,
        f"{resolve_output_folder(spark, output)}/user_year_report.csv",
        sort_keys,
        one_file,
    )
    return report


def tag_year_question_ranking(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tags: Sequence[str] = tag_plans.STUDIED_TAGS,
    summaries: str | None = None,
    one_file: bool = True,
) -> DataFrame:
    """Rank questions by answer count within each tag and year, for the given `tags`.

    `summaries` is the output folder of `question_summary_tables`. Writes `tag_year_ranking.csv`.
    """
    owners, totals = _get_or_create_summary_tables(spark, source, summaries)
    all_posts = read_table(spark, source, "qa_posts")
    ranking = materialise(
        reports.rank_questions_by_tag_year(all_posts, owners, totals, tags)
    )
    path = f"{resolve_output_folder(spark, output)}/tag_year_ranking.csv"
    write_csv_report(ranking, path, ["tag", "ask_year", "place"], one_file)
    return ranking


def user_tag_yearly_change(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_questions: int = 0,
    summaries: str | None = None,
    one_file: bool = True,
) -> DataFrame:
    """Count questions per user name, tag and year, with the change from the previous active year.

    `summaries` is the output folder of `question_summary_tables`. Writes `user_tag_changes.csv`.
    """
    owners, _ = _get_or_create_summary_tables(spark, source, summaries)
    all_posts, users = _read_posts_and_users(spark, source)
    changes = materialise(
        reports.yearly_change_by_name_and_tag(all_posts, owners, users, min_questions)
    )
    path = f"{resolve_output_folder(spark, output)}/user_tag_changes.csv"
    write_csv_report(changes, path, ["user_name", "tag", "ask_year"], one_file)
    return changes


def questions_per_user_histogram(
    spark: SparkSession, source: Source, *, max_questions: int = 34
) -> DataFrame:
    """Compute a histogram of questions per user, for users with at least one question."""
    return participation.question_histogram(
        read_table(spark, source, "qa_posts"), max_questions
    )


def answers_per_user_histogram(
    spark: SparkSession, source: Source, *, max_answers: int = 130
) -> DataFrame:
    """Compute a histogram of answers per user, including users with no answers."""
    return participation.answer_histogram(
        *_read_posts_and_users(spark, source), max_answers
    )


def user_answer_share(
    spark: SparkSession, source: Source, *, missing_as_zero: bool = False
) -> DataFrame:
    """Compute the share of each user's posts that are answers."""
    return participation.compute_answer_shares(
        *_read_posts_and_users(spark, source), missing_as_zero
    )


def answer_share_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a histogram of users by the percentage of their posts that are answers."""
    return participation.share_histogram(user_answer_share(spark, source))


def signup_to_first_question(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's time from sign-up to their first question."""
    return waits.first_question_waits(*_read_posts_and_users(spark, source))


def question_response_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each question's time to first answer and time to accepted answer."""
    return waits.response_times(read_table(spark, source, "qa_posts"))


def community_response_averages(
    spark: SparkSession, source: Source, *, fact_table: str | None = None
) -> DataFrame:
    """Compute the average time to first question, first answer and accepted answer.

    `fact_table` is the path of the `facts` table from `activity_fact_table`. If set, it is the only input.
    """
    if fact_table:
        return waits.average_waits(
            *facts.extract_posts_and_users(
                configure_session(spark).read.parquet(fact_table)
            )
        )
    return waits.average_waits(*_read_posts_and_users(spark, source))


def responder_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Score users by the response time of their first answers."""
    return waits.responder_percentiles(read_table(spark, source, "qa_posts"))


def question_filter_searches(
    spark: SparkSession,
    source: Source,
    *,
    searches: Mapping | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Run a batch of range, list and text searches on questions in a single scan.

    `searches` maps a name to `SearchCriteria` fields, e.g. `{"hot": {"above": {"score": 100}}}`.
    """
    criteria_by_name = lookups.STANDARD_SEARCHES
    if searches is not None:
        criteria_by_name = {
            name: lookups.SearchCriteria(**conditions)
            for name, conditions in searches.items()
        }
    return lookups.search_questions(
        read_table(spark, source, "qa_posts"), criteria_by_name, limit
    )
