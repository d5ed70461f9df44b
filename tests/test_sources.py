"""Tests for raw input formats, single-file outputs and the session's shared checkpoint directory."""

import csv
import json
import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from atalaya.jobs.community_loads import posts_random_sample, user_profile_upsert
from atalaya.jobs.community_reports import (
    question_summary_tables,
    top_answered_questions,
    user_year_comment_report,
)
from atalaya.jobs.news_loads import corpus_word_count, news_index_load, rss_item_extract
from atalaya.jobs.weather import weather_clean_load
from atalaya.session import session_settings, get_shared_folder
from atalaya.sources.csv_exports import CsvExport
from atalaya.sources.schemas import TABLES
from atalaya.sources.sinks import write_csv_report, write_gzip_parquet
from atalaya.sources.tables import read_table
from tests import awkward
from tests.rows import read_json_lines, report, read_text_lines, collect_sorted_tuples


def list_non_checksum_files(directory) -> list[str]:
    return sorted(name for name in os.listdir(directory) if not name.endswith(".crc"))


def save(path, content, seconds=0) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=2), "utf-8"
    )
    os.utime(path, (1_700_000_000 + seconds,) * 2)


def test_reads_posts_from_multiline_csv_export(spark, tmp_path):
    answers = [
        awkward.post_line(n, post_type_id=2, parent_id=7, body='"two\nlines ""q"" \\"')[
            2:
        ]
        for n in (1, 2)
    ]
    malformed = awkward.post_line(3, post_type_id=2, parent_id=7, score="x")[2:]
    save(
        tmp_path / "Posts.csv",
        "\n".join([",".join(TABLES["qa_posts"]), *answers, malformed, "4,5"]),
    )
    source = {
        "qa_posts": CsvExport(
            [tmp_path / "Posts.csv"], multi_line=True, quarantine=str(tmp_path)
        )
    }
    assert collect_sorted_tuples(top_answered_questions(spark, source)) == [(7, 2, 1)]
    posts_df = read_table(spark, source, "qa_posts").selectExpr(
        "body", "string(creation_date)"
    )
    assert collect_sorted_tuples(posts_df.distinct()) == [
        ('two\nlines "q" \\', "2025-11-14 20:39:39.214")
    ]
    reasons = pq.read_table(tmp_path / "qa_posts_rejected")["reason"].to_pylist()
    assert reasons == ["bad score", "wrong number of fields"]


def test_unclosed_quote_rejects_only_one_line_across_input_splits(spark, tmp_path):
    # The sixth record is intentionally malformed.
    records = [
        awkward.post_line(n, body='"never closed' if n == 5 else '"a, b"')[2:]
        for n in range(1000)
    ]
    save(tmp_path / "Posts.csv", "\n".join(["Id,AcceptedAnswerId", *records]))
    paths = [tmp_path / "Posts.csv"]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        posts_df = read_table(
            spark, {"qa_posts": CsvExport(paths, quarantine=str(tmp_path))}, "qa_posts"
        )
    assert collect_sorted_tuples(posts_df, "id", "body") == [
        (n, "a, b") for n in range(1000) if n != 5
    ]
    assert len(posts_df.inputFiles()) > 1
    [rejected] = pq.read_table(tmp_path / "qa_posts_rejected").to_pylist()
    assert (rejected["reason"], rejected["line"]) == ("quotes do not close", records[5])
    for options in ({"strict": True}, {"multi_line": True}):
        with pytest.raises(ValueError, match="not close"):
            read_table(spark, {"qa_posts": CsvExport(paths, **options)}, "qa_posts")


def test_comment_report_fails_on_malformed_input(spark, source_of, tmp_path):
    input_dir = source_of(qa_posts=awkward.POSTS, qa_users=awkward.USERS)
    save(tmp_path / "Comments.csv", "not,a\ntable,at all")
    source = {
        table: f"{input_dir}/{table}.parquet" for table in ("qa_posts", "qa_users")
    }
    with pytest.raises(ValueError, match="2 bad record"):
        user_year_comment_report(
            spark, source | {"qa_comments": str(tmp_path / "Comments.csv")}
        )


def test_user_upsert_prefers_latest_file_regardless_of_load_order(
    spark, source_of, tmp_path
):
    input_dir = source_of(qa_posts=[], qa_users=awkward.USERS[:1])
    source = {
        table: f"{input_dir}/{table}.parquet" for table in ("qa_posts", "qa_users")
    }
    for seconds in (1, 2, 0):
        path = tmp_path / f"{seconds}.txt"
        save(
            path,
            "\n" * (5 - seconds) + awkward.user_line(1, reputation=seconds),
            seconds,
        )
        users_df = user_profile_upsert(
            spark, source | {"qa_dump_lines": str(path)}, str(tmp_path / "out")
        )
    assert collect_sorted_tuples(users_df, "user_id", "reputation", "origin") == [
        (1, 2, "updated")
    ]


def test_line_ids_follow_input_order_across_files(spark, tmp_path, like_a_cluster):
    save(tmp_path / "z.txt", "".join(f"{i}\n" for i in range(1, 501)))
    save(tmp_path / "a.txt", "501\n502\n")
    lines_df = read_table(
        spark,
        {"qa_dump_lines": [tmp_path / "z.txt", tmp_path / "a.txt"]},
        "qa_dump_lines",
    )
    assert collect_sorted_tuples(lines_df, "line_id", "line") == [
        (i, str(i)) for i in range(1, 503)
    ]


def test_word_count_reads_text_files(spark, tmp_path):
    save(tmp_path / "book.txt", "a b\na,\ta")
    corpus_word_count(spark, {"documents": f"{tmp_path}/*.txt"}, str(tmp_path / "out"))
    assert sorted(read_text_lines(tmp_path / "out" / "word_counts")) == [
        "a\t2",
        "a,\t1",
        "b\t1",
    ]


def test_weather_json_field_names_are_case_insensitive(spark, tmp_path):
    save(
        tmp_path / "b.json",
        [{"FECHA": "2024-01-02", "indicativo": "1", "presMax": "1,5"}, {"fecha": "?"}],
    )
    save(
        tmp_path / "a.json",
        [{"fecha": "2024-01-02", "Indicativo": "1", "presmax": 2.5}],
        seconds=60,
    )
    save(
        tmp_path / "c.json",
        '{"fecha": "2024-01-03"}\n{"fecha": "2024-01-04", "presmax": "3"}\n',
        seconds=61,
    )
    stored_df = weather_clean_load(
        spark, {"weather_raw": f"{tmp_path}/*.json"}, str(tmp_path / "out")
    )
    rows_in_download_order = [
        row[1:]
        for row in collect_sorted_tuples(stored_df, "record_id", "station", "presmax")
    ]
    assert rows_in_download_order == [("1", 1.5), ("1", 2.5), (None, None), (None, 3)]
    assert pq.read_table(tmp_path / "out" / "quarantine")["fecha"].to_pylist() == ["?"]


def test_article_files_load_in_modification_time_order(spark, tmp_path):
    article = {
        "date": "2025-12-01",
        "url": "https://news.example/1",
        "title": "t",
        "content": "año",
    }
    save(tmp_path / "in" / "rss" / "1.json", article | {"document_type": "rss"})
    save(tmp_path / "in" / "html" / "1.json", article, seconds=60)
    save(tmp_path / "in" / "html" / "2.json", "{")
    for paths in (
        f"{tmp_path}/in/html/*.json",
        [tmp_path / "in" / "html", tmp_path / "in" / "rss"],
    ):
        stored_df = news_index_load(spark, {"news_docs": paths}, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        stored_df, "folder", "content", "document_type", "n_copies"
    ) == [("html", "año", None, 2)]
    assert report(tmp_path / "out" / "load.json") == {
        "n_files_read": 3,
        "n_files_skipped": 1,
        "n_articles_stored": 1,
    }
    assert read_json_lines(tmp_path / "out" / "skipped_files")[0]["file_path"].endswith(
        "html/2.json"
    )


def test_reloaded_article_is_counted_once_when_modification_times_tie(spark, tmp_path):
    for subdir in ("rss", "html"):
        save(
            tmp_path / subdir / "1.json",
            {"date": "2025-12-01", "url": subdir, "title": "t", "content": "c"},
        )
    for paths in ([tmp_path / "rss"], [tmp_path / "rss", tmp_path / "html"]):
        stored_df = news_index_load(spark, {"news_docs": paths}, str(tmp_path / "out"))
    assert collect_sorted_tuples(stored_df, "url", "n_copies") == [
        ("html", 1),
        ("rss", 1),
    ]


def test_read_table_rejects_missing_inputs_and_invalid_formats(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "qa_posts")
    for source in ({}, {"qa_posts": ["a.csv", "b.parquet"]}, {"qa_posts": "a.txt"}):
        with pytest.raises(ValueError):
            read_table(spark, source, "qa_posts")


def test_single_file_csv_preserves_order_and_text(spark, tmp_path, like_a_cluster):
    path = tmp_path / "report.csv"
    write_csv_report(spark.range(0), str(path))
    assert path.read_text() == "id\n"
    write_csv_report(
        spark.range(500).selectExpr("-id AS n", """' a,"b" ñ\\\\ ' AS text"""),
        str(path),
        ["n"],
    )
    with path.open(encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["n", "text"],
            *([str(n), ' a,"b" ñ\\ '] for n in range(-499, 1)),
        ]
    assert list_non_checksum_files(tmp_path) == ["report.csv"]


@pytest.mark.parametrize("n_rows", [0, 500])
def test_writes_single_gzip_parquet_file(spark, tmp_path, n_rows):
    path = tmp_path / "table.parquet"
    for count in (9, n_rows):
        write_gzip_parquet(spark.range(0, count, 1, 4), str(path))
    file = pq.ParquetFile(path)
    assert (
        file.read()["id"].to_pylist() == list(range(n_rows))
        and spark.read.parquet(str(path)).count() == n_rows
    )
    assert all(
        file.metadata.row_group(i).column(0).compression == "GZIP"
        for i in range(file.num_row_groups)
    )
    assert list_non_checksum_files(tmp_path) == ["table.parquet"]


def test_csv_report_writes_part_files_only_when_requested(spark, tmp_path):
    path = tmp_path / "report.csv"
    for _ in range(2):
        write_csv_report(spark.range(0, 500, 1, 4), str(path), one_file=False)
    assert (
        len(list(path.glob("part-*"))) == 4
        and spark.read.csv(str(path), header=True).count() == 500
    )
    with pytest.raises(ValueError, match="is a folder"):
        write_csv_report(spark.range(1), str(path))


@pytest.mark.parametrize("one_file", [True, False])
def test_csv_report_does_not_overwrite_directory_with_unrelated_files(
    spark, tmp_path, one_file
):
    save(tmp_path / "notes.txt", "keep me")
    with pytest.raises(ValueError):
        write_csv_report(spark.range(1), str(tmp_path), one_file=one_file)
    assert list_non_checksum_files(tmp_path) == ["notes.txt"]


def test_summary_tables_do_not_overwrite_input_or_each_other(
    spark, source_of, tmp_path
):
    source = source_of(qa_posts=awkward.POSTS)
    for output_paths in (
        {"answers_path": f"{source}/qa_posts.parquet"},
        {"questions_path": f"file://{source}/./qa_posts.parquet"},
        {"answers_path": f"{tmp_path}/a", "questions_path": f"file:{tmp_path}/a"},
    ):
        with pytest.raises(ValueError):
            question_summary_tables(spark, source, **output_paths)
    with pytest.raises(ValueError, match="overwrite the input"):
        question_summary_tables(
            spark,
            {"qa_posts": f"{source}/*.parquet"},
            answers_path=f"{source}/qa_posts.parquet",
        )
    assert pq.read_table(f"{source}/qa_posts.parquet").num_columns == 22


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_random_sample_does_not_overwrite_input(spark, source_of):
    source = source_of(qa_posts=awkward.POSTS)
    with pytest.raises(ValueError, match="overwrite the input"):
        posts_random_sample(spark, source, source)


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/1"])
def test_shared_folder_uses_configured_checkpoint_dir(in_use):
    checkpoint_dirs = [in_use]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert (
        get_shared_folder(session) == get_shared_folder(session) == "hdfs:///scratch"
        and len(checkpoint_dirs) == 2
    )
