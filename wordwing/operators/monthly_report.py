"""Build the monthly delay report per airline from raw string fields.

Source records and stored rows both expose a ``fields`` column, so the same rules apply to both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.fields import field_text, field_value, typed_fields
from wordwing.functions.numeric import all_not_null, zero_if_null, sums, integer_divide
from wordwing.operators.flights import airline_name

MONTH_KEY = ("carrier", "flight_month")


def is_in_year(year: int) -> Column:
    """Return whether a record's raw year field is an exact string match for ``year``."""
    return field_text("flight_year") == str(year)


def is_not_cancelled(numeric_flag: bool = False) -> Column:
    """Return whether a record counts as operated.

    By default a record is cancelled only if its flag is the string ``1``. With ``numeric_flag``
    the flag is compared as a number, so values such as ``1.00`` also count as cancelled.
    """
    if numeric_flag:
        return ~field_value("cancelled").eqNullSafe(1)
    return field_text("cancelled") != "1"


def delay_columns(carrier: Column | None = None) -> list[Column]:
    """Return the report's input columns. ``carrier`` defaults to the record's carrier field."""
    carrier = field_text("unique_carrier") if carrier is None else carrier
    return [
        carrier.alias("carrier"),
        *typed_fields("flight_month", "arr_delay_minutes"),
    ]


def totals(delays: DataFrame) -> DataFrame:
    """Aggregate ``delay_columns`` rows into ``n_flights`` and ``total_delay`` per carrier and month."""
    return (
        delays.filter(all_not_null(*MONTH_KEY, "arr_delay_minutes"))
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("n_flights"),
            F.sum("arr_delay_minutes").alias("total_delay"),
        )
    )


def aggregate_year_totals(records: DataFrame, year: int) -> DataFrame:
    """Aggregate one year's operated flights, using the records' own year and carrier fields."""
    return totals(
        records.filter(is_in_year(year) & is_not_cancelled()).select(*delay_columns())
    )


def apply_totals_delta(
    stored_totals: DataFrame, removed_totals: DataFrame, added_totals: DataFrame
) -> DataFrame:
    """Update stored totals incrementally: subtract those of removed rows and add those of new rows."""
    retractions = removed_totals.withColumns(
        {name: -F.col(name) for name in ("n_flights", "total_delay")}
    )
    return (
        stored_totals.unionByName(retractions)
        .unionByName(added_totals)
        .groupBy(*MONTH_KEY)
        .agg(*sums("n_flights", "total_delay"))
        .filter(F.col("n_flights") > 0)
    )


def join_totals(**named_totals: DataFrame) -> DataFrame:
    """Full outer join two sets of totals on carrier and month, as ``n_<name>`` and ``delay_<name>``."""
    left, right = (
        df.withColumnsRenamed(
            {"n_flights": f"n_{name}", "total_delay": f"delay_{name}"}
        )
        for name, df in named_totals.items()
    )
    joined = left.join(right, list(MONTH_KEY), "full")
    measures = joined.drop(*MONTH_KEY).columns
    return joined.select(
        *MONTH_KEY, *(zero_if_null(name).alias(name) for name in measures)
    )


def reconcile(source_totals: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Compare counts and whole-minute average delays between the source records and the store.

    They differ where records share a row key and therefore overwrite each other in the store.
    """
    return join_totals(records=source_totals, stored=stored_totals).select(
        *MONTH_KEY,
        "n_records",
        integer_divide("delay_records", "n_records").alias("avg_records"),
        "n_stored",
        integer_divide("delay_stored", "n_stored").alias("avg_stored"),
    )


def format_report_lines(monthly_totals: DataFrame) -> DataFrame:
    """Format average delays as one ``months`` string per ``airline``, e.g. ``(1, 12),(2, 7)``."""
    monthly_average = F.struct(
        "flight_month", integer_divide("total_delay", "n_flights").alias("average")
    )
    entries = F.transform(
        F.sort_array(F.collect_list(monthly_average)),
        lambda entry: F.format_string(
            "(%d, %d)", entry["flight_month"], entry["average"]
        ),
    )
    return monthly_totals.groupBy(airline_name("carrier").alias("airline")).agg(
        F.array_join(entries, ",").alias("months")
    )
