"""Tests for transit indicators on datasets small enough to verify by hand."""

import csv
import random
from datetime import timedelta

import pytest

from atalaya.jobs import transit_trips as trips
from atalaya.jobs import transit_workshops as workshops
from atalaya.jobs.sql import equivalent_sql
from tests.comparison import assert_same_rows, run_sql
from tests.rows import at, make_stock_movement, trip, collect_sorted_tuples


def test_fleet_and_shift_indicators(spark, source_of):
    trip_fields = {"driver_id": 1, "vehicle_id": 1, "minutes": 120}
    trip_reports = [
        trip(n, n, f"2024-04-{departure}", **trip_fields)
        for n, departure in enumerate(["01T08:00", "01T20:00", "02T06:00"])
    ]
    repair_fields = {
        "repair_id": 1,
        "repair_opened_at": at("2024-04-10"),
        "repair_closed_at": at("2024-04-12T09:00"),
    }
    source = source_of(
        bus_trips=trip_reports,
        stock_moves=[
            make_stock_movement(1, "2024-04-11", vehicle_id=2, **repair_fields)
        ],
    )
    assert workshops.fleet_and_shift_indicators(spark, source).first().asDict() == {
        "year_month": "2024-04",
        "n_vehicles": 2,
        "n_days_in_repair": 3,
        "pct_fleet_available": pytest.approx(95),
        "n_shifts": 2,
        "pct_overtime": pytest.approx(100 * 6 / 16),
        "n_long_duties": 1,
        "n_long_drives": 0,
        "n_short_rests": 1,
        "pct_shifts_in_breach": 100,
    }


def test_rework_matches_pairwise_repair_comparison(spark, source_of):
    rng, movements = random.Random(1), []
    for i in range(600):
        opened_at = at("2024-01-01") + timedelta(days=rng.randrange(700))
        timestamps = {
            "repair_opened_at": opened_at,
            "repair_closed_at": opened_at + timedelta(days=rng.randrange(-40, 10)),
        }
        vehicle_id = 0 if i % 3 == 0 else rng.randrange(40)
        movements.append(
            make_stock_movement(
                i,
                "2024-01-01",
                workshop=i,
                repair_id=i,
                vehicle_id=vehicle_id,
                **timestamps,
            )
        )
    source = source_of(stock_moves=movements)
    assert_same_rows(
        workshops.repair_indicators(spark, source),
        run_sql(equivalent_sql()["repair_indicators"], source),
    )


def test_inventory_revalues_component_across_many_workshops(spark, source_of):
    movements = [
        make_stock_movement(
            i,
            f"2024-{i % 12 + 1:02}-15",
            workshop=i % 450,
            cost=f"{i % 7}.50",
            abc_class="A",
        )
        for i in range(1000)
    ]
    source = source_of(stock_moves=movements)
    expected = run_sql(equivalent_sql()["inventory_monthly_indicators"], source)
    assert_same_rows(workshops.inventory_monthly_indicators(spark, source), expected)


def test_line_delay_comparison_filters_by_slot_and_day_type(spark, source_of):
    delays_by_departure = {
        "2024-01-01T08:00": 4,
        "2024-01-01T09:00": 20,
        "2024-01-06T08:00": 30,
    }
    source = source_of(
        bus_trips=[
            trip(delay, delay, departure, delay)
            for departure, delay in delays_by_departure.items()
        ]
    )
    assert collect_sorted_tuples(
        trips.line_delay_comparison(spark, source, slots=[8], day_type="working")
    ) == [(1, 1, 0, 4, 4)]


def test_slot_incident_table_writes_single_csv_file(spark, source_of, tmp_path):
    source = source_of(
        bus_trips=[trip(delay, delay, late=delay) for delay in (0, 1, 2, 20)]
    )
    trips.slot_incident_table(spark, source, str(tmp_path))
    with (tmp_path / "slots.csv").open() as file:
        assert list(csv.reader(file)) == [
            [
                "slot",
                "answer",
                "pct_punctual",
                "pct_severe",
                "pct_operated",
                "pct_saturated",
            ],
            ["8", "no", "25.0", "75.0", "0.0", ""],
            ["8", "yes", "75.0", "25.0", "100.0", ""],
        ]
