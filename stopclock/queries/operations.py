"""Operational performance queries for trips, stops, disruptions and journeys through the network."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import disruptions, network, runs, stop_service
from stopclock.queries._inputs import QueryInputs

_HUB_STOP_ID = "hub-central"


def worst_trips_per_route(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequently late scheduled trips per route."""
    return runs.worst_trips(QueryInputs(spark, folder).scored_visits, k)


def segment_running_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running time and added delay between consecutive stops."""
    inputs = QueryInputs(spark, folder)
    return runs.segment_running_times(inputs.trip_updates_to_shuffle, inputs.stop_times)


def skipped_stop_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Find sequences of consecutive skipped stops within each trip."""
    return runs.skipped_stretches(QueryInputs(spark, folder).trip_updates_to_shuffle)


def knock_on_delay_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace late starts back through the same vehicle's earlier trips."""
    return runs.knock_on_chains(QueryInputs(spark, folder).scored_visits)


def stop_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dwell times per stop and hour of the day."""
    return stop_service.dwell_times(QueryInputs(spark, folder).visits)


def headway_regularity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure bunching and gaps between consecutive vehicles at each stop."""
    return stop_service.headway_regularity(QueryInputs(spark, folder).scored_visits)


def transfer_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the success rate of scheduled transfers between routes."""
    inputs = QueryInputs(spark, folder)
    return stop_service.transfer_reliability(inputs.visits, inputs.stop_times)


def disruption_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the start and end of each route's sequences of disrupted hours."""
    return disruptions.find_episodes(QueryInputs(spark, folder).scored_visits)


def delay_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group severe delays that propagate along trips and through shared stops into incidents."""
    return disruptions.find_incidents(QueryInputs(spark, folder).scored_visits)


def stop_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the stop network, revealing stops that no trip links to the rest."""
    return network.stop_networks(QueryInputs(spark, folder).stop_times)


def earliest_arrivals(
    spark: SparkSession, folder: str, origin: str = _HUB_STOP_ID
) -> DataFrame:
    """Compute the earliest actual arrival and fewest rides from ``origin`` to each stop, per day."""
    return network.earliest_arrivals(QueryInputs(spark, folder).visits, origin)


def hub_journey_reliability(
    spark: SparkSession, folder: str, origin: str = _HUB_STOP_ID
) -> DataFrame:
    """Compare planned and actual journey times from ``origin`` to each stop, assuming that riders replan."""
    inputs = QueryInputs(spark, folder)
    return network.journey_reliability(inputs.visits, inputs.stop_times, [origin])
