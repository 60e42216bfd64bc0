"""Read-only point lookups and prefix scans on the flight store.

Lookups work with any store layout. In a clustered store, only files whose key range contains a
requested key are opened. For up to tens of thousands of keys, Bloom filters also prune the row
groups within those files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.plans.scratch import materialize
from wordwing.plans.skew import anti_join, lookup_join
from wordwing.sources import files, flight_csv
from wordwing.sources.flight_store import (
    STORE_COLUMNS,
    key_prefix,
    open_store,
    read_store,
    row_key,
)
from wordwing.sources.layouts import Clustered
from wordwing.sources.lines import read_lines
from wordwing.sources.outputs import publish_table
from wordwing.sources.tables import create_single_column_df


def cluster_store(
    spark: SparkSession, store_path: str, layout: Clustered = Clustered()
) -> DataFrame:
    """Rewrite the store clustered by row key, with Bloom filters. Later loads keep this layout."""
    open_store(spark, store_path).rearrange(layout)
    return read_store(spark, store_path)


def lookup_by_key(requests: DataFrame, store_path: str) -> DataFrame:
    """Add ``found``, ``year_cell`` and ``packed`` by ``row_key`` to a DataFrame of any size.

    Keys must match exactly, including case and whitespace. Stored values are returned unchanged.
    """
    stored_rows = open_store(requests.sparkSession, store_path).read(
        matching=requests.select("row_key")
    )
    matches = stored_rows.select(
        "row_key", F.lit(True).alias("found"), "year_cell", "packed"
    )
    is_found = F.col("found").isNotNull().alias("found")
    joined = lookup_join(requests, matches, ["row_key"], "left")
    return joined.select(*requests.columns, is_found, "year_cell", "packed")


def get_rows(
    spark: SparkSession, store_path: str, row_keys: tuple[str, ...]
) -> DataFrame:
    """Fetch the given row keys from the store, flagging those that are not found."""
    return lookup_by_key(
        create_single_column_df(spark, "row_key", row_keys), store_path
    )


def look_up_records(
    spark: SparkSession, input_path: str, store_path: str, output_path: str
) -> DataFrame:
    """Write the stored rows that match the row keys in flight files, without loading the files.

    Each file is a batch, with one output row per distinct key and its number of occurrences. All
    batches are served from the same store version. Malformed lines are written to
    ``_rejected``.
    """
    files.require_path_absent(spark, output_path)
    records, rejects = flight_csv.split_valid_records(
        read_lines(spark, input_path), ["file_name", row_key()]
    )
    requests = records.groupBy("file_name", "row_key").agg(
        F.count("*").alias("n_asked")
    )
    results = lookup_by_key(materialize(requests), store_path)
    return publish_table(results, output_path, rejects=rejects)


def lookup_by_prefix(requests: DataFrame, store_path: str) -> DataFrame:
    """Join any number of distinct ``prefix`` values to the stored rows whose keys start with them.

    A row appears once per matching prefix. An unmatched prefix yields one row with null values.
    """
    store = open_store(requests.sparkSession, store_path)
    matches = materialize(
        store.read_prefixes(requests.select("prefix")).select("prefix", *STORE_COLUMNS)
    )
    unmatched = anti_join(requests, matches.select("prefix").distinct())
    results = lookup_join(matches, requests, ["prefix"]).unionByName(
        unmatched, allowMissingColumns=True
    )
    return results.select(*requests.columns, *STORE_COLUMNS)


def scan_prefixes(
    spark: SparkSession, store_path: str, prefixes: tuple[str, ...]
) -> DataFrame:
    """Fetch the stored rows whose keys start with the given prefixes, such as 2008-01-15_AA_."""
    return lookup_by_prefix(
        create_single_column_df(spark, "prefix", prefixes).distinct(), store_path
    )


def look_up_departures(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    output_path: str,
    n_pieces: int = 3,
) -> DataFrame:
    """Write the stored flights that share a date, airline and airport with a flight file record.

    This finds rows related to a delivery, such as the same flight under another number. Set
    ``n_pieces`` to 2 to match on date and airline, or to 1 to match on date only. The files are not
    loaded, and malformed lines are written to ``_rejected``.
    """
    files.require_path_absent(spark, output_path)
    records, rejects = flight_csv.split_valid_records(
        read_lines(spark, input_path), [key_prefix(n_pieces)]
    )
    requests = records.groupBy("prefix").agg(F.count("*").alias("n_asked"))
    results = lookup_by_prefix(materialize(requests), store_path)
    return publish_table(results, output_path, rejects=rejects)
