"""Filter and deduplicate flight records for analysis."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import all_not_null
from wordwing.plans.ordering import latest_per_key
from wordwing.sources.schemas import FLIGHT_KEY_COLUMNS

# Prefix added to the carrier code to form the airline name in reports.
AIRLINE_PREFIX = "AIR-"
# A flight is late if it arrives at least this many minutes behind schedule.
LATE_THRESHOLD_MINUTES = 15
# Default year for the monthly reports.
REPORT_YEAR = 2008
# Deduplication order: the record with the highest values is the flight's latest version.
RECENCY_COLUMNS = ("received_at", "record_id")


@dataclass(frozen=True)
class Market:
    """An ``origin``-``dest`` airport pair and the half-open date range [``start``, ``end``)."""

    origin: str = "ORD"
    dest: str = "JFK"
    start: date = date(2007, 6, 1)
    end: date = date(2008, 6, 1)

    @property
    def codes(self) -> tuple[str, str]:
        """Return the origin and destination codes, lowercased to match the output of ``flown``."""
        return self.origin.lower(), self.dest.lower()

    def covers(self, day: Column) -> Column:
        """Return whether ``day`` falls within the date range."""
        return (day >= F.lit(self.start)) & (day < F.lit(self.end))


ORD_TO_JFK = Market()


def airline_name(carrier: str) -> Column:
    """Return the airline name used in reports, or just the prefix if the carrier is null."""
    return F.concat_ws("", F.lit(AIRLINE_PREFIX), carrier)


def is_operated_as_planned() -> Column:
    """Return whether a flight is known to be neither cancelled nor diverted."""
    return (F.col("cancelled") == 0) & (F.col("diverted") == 0)


def lowercase_airport_codes(flights: DataFrame) -> DataFrame:
    """Lowercase ``origin`` and ``dest``. Whitespace is not trimmed."""
    return flights.withColumns({"origin": F.lower("origin"), "dest": F.lower("dest")})


def flown(flights: DataFrame, market: Market | None = None) -> DataFrame:
    """Return operated flights with a non-null date, origin, destination and arrival delay.

    Airport codes are lowercased. If ``market`` is given, also filter to its date range.
    """
    is_valid = is_operated_as_planned() & all_not_null(
        "flight_date", "origin", "dest", "arr_delay_minutes"
    )
    if market:
        is_valid &= market.covers(F.col("flight_date"))
    return lowercase_airport_codes(flights.filter(is_valid))


def current_records(flights: DataFrame) -> DataFrame:
    """Return each flight's latest full record, with its distinct record count as ``n_versions``.

    Records with an incomplete flight key are dropped.
    """
    keyed_flights = flights.filter(all_not_null(*FLIGHT_KEY_COLUMNS))
    version_counts = keyed_flights.groupBy(*FLIGHT_KEY_COLUMNS).agg(
        F.count_distinct("record_id").alias("n_versions")
    )
    return latest_per_key(keyed_flights, FLIGHT_KEY_COLUMNS, RECENCY_COLUMNS).join(
        version_counts.hint("merge"), list(FLIGHT_KEY_COLUMNS)
    )


def get_reports_missing_key(flights: DataFrame) -> DataFrame:
    """Return the records with a null in any flight key column."""
    return flights.filter(~all_not_null(*FLIGHT_KEY_COLUMNS))
