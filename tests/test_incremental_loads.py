"""Test that loads and streams produce the same tables regardless of batching, input order, replays or restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from atalaya.jobs import streams
from atalaya.jobs import transit_trips as trips
from atalaya.jobs import transit_workshops as workshops
from atalaya.jobs.sql import equivalent_sql
from atalaya.sources.stored import KeyedTable
from tests import awkward
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    at,
    make_stock_movement,
    reading,
    trip,
    collect_sorted_tuples,
    write_rows,
)

SQL = equivalent_sql()


def make_out_of_order_batches(rows: list[dict]) -> list[list[dict]]:
    return [rows[::3], rows[2::3], rows[1::3]]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (trips.trips_fact_load, "bus_trips"),
        (trips.driver_dimension_scd4, "bus_trips"),
        (workshops.part_dimension_scd2, "stock_moves"),
    ],
)
def test_incremental_and_replayed_loads_match_full_load(
    spark, source_of, tmp_path, job, table
):
    rows = awkward.ALL_TABLES[table]
    for batch in [*make_out_of_order_batches(rows), rows[::3]]:
        stored = job(spark, source_of(**{table: batch}), str(tmp_path))
    assert_same_rows(stored, run_sql(SQL[job.__name__], source_of(**{table: rows})))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.weather_resumable_stream, "weather_raw"),
        (streams.monthly_question_scores_stream, "qa_posts"),
        (streams.trips_punctuality_stream, "bus_trips"),
    ],
)
def test_restarted_streams_match_batch_result(spark, tmp_path, job, table):
    first_batch, *later_batches = make_out_of_order_batches(awkward.ALL_TABLES[table])
    for new_batches in ([first_batch], later_batches, []):
        for batch in new_batches:
            n_files = len(list(tmp_path.glob(f"{table}.parquet/*")))
            write_rows(
                tmp_path / f"{table}.parquet" / f"{n_files}.parquet", table, batch
            )
        stored = job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)
    assert_same_rows(stored, run_sql(SQL[job.__name__], str(tmp_path)))


def feed(fetch_id: int, *article_ids: int) -> dict:
    item_body = (
        "<title>t</title><description>d</description><pubDate>2025-12-01</pubDate>"
    )
    items = "".join(
        f"<item><link>https://news.example/{article_id}</link>{item_body}</item>"
        for article_id in article_ids
    )
    response = {"status": 200, "body": f"<rss><channel>{items}</channel></rss>"}
    return {
        "fetch_id": fetch_id,
        "spider": "rss",
        "url": "feed",
        "fetched_at": at("2025-12-01"),
        **response,
    }


@pytest.mark.parametrize(
    ("job", "table", "first", "second", "stored"),
    [
        (
            streams.trips_punctuality_stream,
            "bus_trips",
            [trip(day, day, f"2024-01-{day:02}") for day in range(1, 9)],
            [trip(9, 3, "2024-01-03", late=20)],
            "trip_facts",
        ),
        (
            streams.news_crawl_index_stream,
            "news_fetches",
            [feed(1, *range(9))],
            [feed(2, 3)],
            "crawled_articles",
        ),
    ],
)
def test_single_row_batch_rewrites_one_small_partition(
    spark, tmp_path, job, table, first, second, stored
):
    files = []
    for batch_no, rows in enumerate([first, second]):
        write_rows(tmp_path / f"{table}.parquet" / f"{batch_no}.parquet", table, rows)
        job(spark, str(tmp_path), str(tmp_path / "out"))
        files.append(set((tmp_path / "out" / stored).rglob("part-*")))
    [rewritten_file] = files[1] - files[0]
    assert (
        len(files[1]) == len(files[0]) > 5
        and pq.read_table(rewritten_file).num_rows <= 2
    )


def test_questions_are_partitioned_by_month(spark, source_of, tmp_path):
    source = source_of(qa_posts=awkward.POSTS)
    for _ in range(2):
        streams.monthly_question_scores_stream(spark, source, str(tmp_path))
    assert pq.read_table(tmp_path / "questions_by_month" / "year_month=2024-02")[
        "question_id"
    ].to_pylist() == [2]


def test_restart_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        return streams.trips_punctuality_stream(
            spark, str(tmp_path), str(tmp_path / "out"), folder_per="day"
        )

    def simulate_failure(*args):
        raise RuntimeError("stopped")

    write_rows(
        tmp_path / "bus_trips.parquet" / "0.parquet",
        "bus_trips",
        [trip(1, 1, "2024-01-31", late=20)],
    )
    run_stream()
    write_rows(
        tmp_path / "bus_trips.parquet" / "1.parquet",
        "bus_trips",
        [trip(2, 1, "2024-02-01")],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "apply", simulate_failure)
        run_stream()
    assert_same_rows(
        run_stream(), run_sql(SQL["trips_punctuality_stream"], str(tmp_path))
    )


def test_driver_is_removed_from_dimension_when_only_trip_is_reassigned(
    spark, source_of, tmp_path
):
    for report_id, driver_id in enumerate([7, 8]):
        source = source_of(bus_trips=[trip(report_id, 1, driver_id=driver_id)])
        current_drivers = trips.driver_dimension_scd4(spark, source, str(tmp_path))
    assert collect_sorted_tuples(current_drivers, "driver_id", "n_versions") == [(8, 1)]
    assert pq.read_table(tmp_path / "employee_history")["driver_id"].to_pylist() == [8]


def test_calendar_has_no_gaps_and_time_of_day_is_separate(spark, source_of, tmp_path):
    source = source_of(bus_trips=[trip(1, 1, "2024-02-28"), trip(2, 2, "2024-03-02")])
    trips.trips_fact_load(spark, source, str(tmp_path))
    assert pq.read_table(tmp_path / "calendar")["day_type"].to_pylist() == [
        "working"
    ] * 3 + ["non_working"]
    assert pq.read_table(tmp_path / "time_of_day").num_rows == 1440


def test_monthly_indicators_overwrite_only_affected_months(spark, source_of, tmp_path):
    for reports in (
        [trip(1, 1, "2024-01-02"), trip(2, 2, "2024-02-02")],
        [trip(3, 2, "2024-02-02", late=9)],
    ):
        trips.line_monthly_indicators(
            spark, source_of(bus_trips=reports), str(tmp_path)
        )
    stored = spark.read.parquet(str(tmp_path / "line_months"))
    assert collect_sorted_tuples(stored, "year_month", "pct_punctual") == [
        ("2024-01", 100),
        ("2024-02", 0),
    ]


def test_late_arriving_movement_preserves_earlier_snapshot_partitions(
    spark, source_of, tmp_path
):
    def refresh_snapshot():
        source = source_of(stock_moves=movements)
        stored = workshops.inventory_daily_snapshot(spark, source, str(tmp_path))
        assert_same_rows(stored, run_sql(SQL["inventory_daily_snapshot"], source))
        return sorted(
            (tmp_path / "stock_snapshot" / "snapshot_date=2024-01-02").iterdir()
        )

    movements = [
        make_stock_movement(1, "2024-01-01", 5, cost="1.00"),
        make_stock_movement(2, "2024-01-05", -1),
    ]
    original_files = refresh_snapshot()
    movements.append(make_stock_movement(3, "2024-01-03", -2, workshop=2, cost="3.00"))
    assert refresh_snapshot() == original_files
    movements.append(make_stock_movement(4, "2024-01-09", 1, part=2))
    assert refresh_snapshot() == refresh_snapshot() == original_files


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path):
    source = {"weather_raw": f"{tmp_path}/*.jsonl"}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.weather_resumable_stream,
            spark,
            source,
            str(tmp_path / "out"),
            every="1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for record_id in (1, 2):
                (tmp_path / "draft").write_text(
                    json.dumps(reading(record_id, "2024-01-02", prec=f"{record_id},5"))
                )
                (tmp_path / "draft").rename(tmp_path / f"{record_id}.jsonl")
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_tuples(future.result(), "record_id", "prec") == [(2, 2.5)]
