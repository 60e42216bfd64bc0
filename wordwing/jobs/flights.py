"""Jobs that validate, load and report on flight records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.functions.fields import with_typed_fields
from wordwing.operators import delays, flights, monthly_report, quality
from wordwing.operators.flights import REPORT_YEAR
from wordwing.plans.scratch import materialize
from wordwing.sources import files
from wordwing.sources.delivery import LINE_KEY, Delivery, line_digest, open_quarantine
from wordwing.sources.flight_csv import split_valid_records
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.lines import read_lines
from wordwing.sources.outputs import (
    REJECTED_DIR,
    publish_table,
    write_parquet,
    write_text,
)
from wordwing.sources.tables import read_with_schema


def validate_files(
    spark: SparkSession, input_path: str, quarantine_path: str
) -> DataFrame:
    """Validate every flight line, quarantine those not ``ok``, and count the results per file."""
    files.require_path_absent(spark, quarantine_path)
    results = quality.validate_lines(read_lines(spark, input_path, numbered=True))
    is_invalid = F.col("verdict") != "ok"
    results = materialize(results.withColumn("line", F.when(is_invalid, F.col("line"))))
    publish_table(results.filter(is_invalid), quarantine_path)
    return quality.count_validation_results(results)


def load_typed(
    spark: SparkSession, input_path: str, table_path: str, strict: bool = False
) -> DataFrame:
    """Load flight files into a typed table partitioned by year and month.

    Unparseable values become null and malformed lines are quarantined; with ``strict``, either
    fails the job. Previously loaded lines are skipped, so the load is idempotent. Line numbering
    for text files continues from earlier loads, so a ``line_id`` is never reused.
    """
    table = KeyedTable(
        spark, table_path, LINE_KEY, partition_by=["flight_year", "flight_month"]
    )
    quarantine = open_quarantine(spark, table_path)
    last_id = max(
        target.notes().get("last_line_id", 0) for target in (table, quarantine)
    )
    new_lines = input_lines = read_lines(
        spark, input_path, numbered=True, after_line_id=last_id
    )
    for target in filter(KeyedTable.exists, (table, quarantine)):
        existing_keys = target.read(matching=input_lines.select("file_name")).select(
            *LINE_KEY
        )
        new_lines = (
            new_lines.select("*", line_digest())
            .join(existing_keys, list(LINE_KEY), "anti")
            .drop("digest")
        )
    parsed = Delivery.of(new_lines, ["fields"], strict)
    last_id = parsed.last_line_id(at_least=last_id)
    quarantine.upsert(parsed.rejects, last_line_id=last_id)
    typed_records = with_typed_fields(parsed.records).hint(
        "rebalance", *table.partition_by
    )
    table.upsert(typed_records, last_line_id=last_id)
    return table.read().drop(*LINE_KEY)


def carrier_monthly_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    year: int = REPORT_YEAR,
    numeric_flag: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read flight files and write one line per airline with its average delay for each month.

    A flight is dropped as cancelled only if its flag is the string ``1``. With ``numeric_flag``,
    ``1.00`` also counts. With ``strict``, a malformed line or an unparseable value fails the job.
    """
    operated_in_year = monthly_report.is_in_year(
        year
    ) & monthly_report.is_not_cancelled(numeric_flag)
    with files.new_output(spark, output_path) as staging_path:
        parsed = split_valid_records(
            read_lines(spark, input_path),
            monthly_report.delay_columns(),
            keep=operated_in_year,
            mentioning=[str(year)],
            strict=strict,
        )
        report = materialize(
            monthly_report.format_report_lines(monthly_report.totals(parsed.records))
        )
        write_text(report.orderBy("airline"), staging_path)
        write_parquet(parsed.rejects, f"{staging_path}/{REJECTED_DIR}")
    return report


def keep_current_records(
    spark: SparkSession, flights_path: str, output_path: str
) -> DataFrame:
    """Write the current record for each flight, quarantining records with an incomplete key."""
    records = read_with_schema(spark, flights_path, "flights")
    current_records = flights.current_records(records)
    return publish_table(
        current_records, output_path, rejects=flights.get_reports_missing_key(records)
    )


def sort_by_carrier(
    spark: SparkSession, flights_path: str, output_path: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Write a year's flights, clustered by carrier and sorted by month, with running delays."""
    files.require_path_absent(spark, output_path)
    running_delays = delays.compute_running_delays(
        read_with_schema(spark, flights_path, "flights"), year
    )
    return publish_table(
        running_delays.sortWithinPartitions("unique_carrier", "pos"), output_path
    )
