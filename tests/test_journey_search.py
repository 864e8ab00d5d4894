"""Tests that journey search work is bounded by the search frontier, whether or not it can be broadcast."""

import pytest
from pyspark.sql import functions as F

from stopclock.operators import network, skew
from stopclock.queries import catalog, load_duckdb_statements
from stopclock.sources.storage import Scratch
from tests.builders import make_df, make_prediction
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


def run(trip_id: str, *stop_times: tuple[str, int]) -> list[dict]:
    return [
        make_prediction(
            trip_id=trip_id,
            stop_id=stop_id,
            stop_sequence=sequence,
            arrival_time=time,
            departure_time=time,
        )
        for sequence, (stop_id, time) in enumerate(stop_times, 1)
    ]


def test_search_boards_each_trip_once_per_iteration_and_does_not_revisit_origin(
    spark, monkeypatch
):
    boarded_trips = []

    def materialize_and_record(scratch, df, original_keep=Scratch.keep):
        materialized_df = original_keep(scratch, df)
        if {"trip_id", "leave_hour"} <= set(materialized_df.columns):
            boarded_trips.append(
                sorted(row.trip_id for row in materialized_df.collect())
            )
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", materialize_and_record)
    visits = run("out", ("hub", 100), ("a", 200), ("b", 300)) + run(
        "back", ("b", 900), ("a", 1000), ("hub", 1100)
    )
    result = network.earliest_arrivals(
        make_df(spark, "trip_updates", visits + run("last", ("hub", 2000))), "hub"
    )
    assert_same_rows(result, [("20261021", "a", 200, 1), ("20261021", "b", 300, 1)])
    assert boarded_trips == [["back", "last", "out"], ["back"]]


def test_boards_at_later_stop_when_trip_times_are_not_monotonic(spark):
    visits = run("out", ("hub", 100), ("a", 200), ("b", 300)) + run(
        "odd", ("a", 5000), ("b", 900), ("c", 1000)
    )
    result = network.earliest_arrivals(make_df(spark, "trip_updates", visits), "hub")
    assert collect_rows(result.filter("stop_id = 'c'")) == [("20261021", "c", 1000, 2)]


def test_journeys_are_unchanged_when_frontier_is_too_large_to_broadcast(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(network, "DEPARTURES_PER_LANE", 2)
    name = "hub_journey_reliability"
    assert (
        assert_matches_sql(
            catalog()[name](spark, odd_folder),
            odd_folder,
            load_duckdb_statements()[name],
        )
        > 0
    )


def test_prefilter_has_no_false_negatives_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_IDS", 16)
    df = spark.range(10_000)
    retained_ids = {
        row.id
        for row in skew.prefilter_by_keys(
            df, df.filter("id % 100 = 0"), ["id"]
        ).collect()
    }
    assert retained_ids >= set(range(0, 10_000, 100)) and len(retained_ids) < 2000


def test_selective_broadcast_join_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key: F.col(key) % 2)
    assert_same_rows(
        skew.selective_broadcast_join(spark.range(10), spark.range(3), ["id"]),
        [(0,), (1,), (2,)],
    )
