"""Input DataFrames shared by most queries."""

from pyspark.sql import DataFrame

from stopclock.operators.events import arrival_events
from stopclock.operators.service_calendar import active_days
from stopclock.operators.visits import latest_visits, compute_visit_delays
from stopclock.sources.warehouse import Warehouse


class QueryInputs(Warehouse):
    """A warehouse of raw tables that also exposes the events and visits derived with default settings."""

    @property
    def events(self) -> DataFrame:
        return arrival_events(self.trip_updates, self.stop_times)

    @property
    def visits(self) -> DataFrame:
        return latest_visits(self.trip_updates_to_shuffle)

    @property
    def scored_visits(self) -> DataFrame:
        return compute_visit_delays(self.visits, self.stop_times)

    @property
    def service_days(self) -> DataFrame:
        return active_days(self.read("calendar"), self.read("calendar_dates"))
