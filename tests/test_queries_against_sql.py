"""Tests that every query with a SQL equivalent returns the same schema and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.settings import LARGE_SCALE_CONF, session_settings
from wordwing.queries import (
    connections,
    delays,
    flight_files,
    index,
    models,
    networks,
    search,
    store,
    streams,
    words,
)

CASES = [
    (search.search_ranking_changes, search.RANKING_CHANGES_SQL),
    (search.feedback_search_job, search.FEEDBACK_SEARCH_SQL),
    (index.index_compaction_job, index.EDITED_POSTINGS_SQL),
    (store.store_prefix_scan_job, store.STORED_DEPARTURES_SQL),
    (search.edited_corpus_search_job, search.EDITED_CORPUS_SEARCH_SQL),
    (search.search_snippets, search.SNIPPETS_SQL),
    (index.frequent_term_sets, index.CLOSED_TERM_SETS_SQL),
    (store.store_key_lookup_job, store.LOOKED_UP_KEYS_SQL),
    (store.store_undo_delivery_job, store.UNDONE_KEYS_SQL),
    (streams.stream_event_pairs, streams.EVENT_PAIRS_SQL),
    (words.word_count_job, words.WORD_COUNTS_SQL),
    (words.letter_word_count_job, words.LETTER_WORD_COUNTS_SQL),
    (words.word_count_no_preagg, words.LETTER_WORD_COUNTS_SQL),
    (words.word_count_from_line_tallies, words.LETTER_WORD_COUNTS_SQL),
    (words.word_count_two_stage, words.LETTER_WORD_COUNTS_SQL),
    (words.line_word_tallies, words.LINE_WORD_TALLIES_SQL),
    (words.file_word_tallies, words.FILE_WORD_TALLIES_SQL),
    (words.tally_volume, words.TALLY_VOLUME_SQL),
    (words.word_rank_coverage, words.WORD_RANK_COVERAGE_SQL),
    (index.word_top_docs, index.WORD_TOP_DOCS_SQL),
    (index.doc_line_validation, index.DOC_LINE_VERDICTS_SQL),
    (index.doc_count_job, index.DOC_COUNT_SQL),
    (index.tfidf_index_job, index.POSTING_TEXT_SQL),
    (index.count_then_index_job, index.WEIGHTED_INDEX_SQL),
    (index.doc_term_frequencies, index.TERM_FREQUENCIES_SQL),
    (index.term_statistics, index.TERM_STATISTICS_SQL),
    (index.full_posting_lists, index.POSTING_BLOCKS_SQL),
    (index.custom_pattern_terms, index.COMPOUND_TERMS_SQL),
    (index.next_term_frequencies, index.NEXT_TERM_SHARES_SQL),
    (index.doc_keywords, index.KEYWORDS_SQL),
    (index.index_apply_edits, index.EDITED_INDEX_SQL),
    (search.index_search, search.INDEX_SEARCH_SQL),
    (search.custom_reindex_job, search.SEARCH_REACH_SQL),
    (search.unanswered_search_terms, search.UNANSWERED_TERMS_SQL),
    (search.cosine_ranked_search, search.COSINE_SEARCH_SQL),
    (search.all_terms_search, search.MATCH_COUNTS_SQL),
    (search.phrase_search, search.PHRASE_HITS_SQL),
    (search.related_docs, search.RELATED_DOCS_SQL),
    (flight_files.flight_csv_validation, flight_files.LINE_VERDICTS_SQL),
    (flight_files.flight_field_profile, flight_files.FIELD_PROFILE_SQL),
    (flight_files.flight_csv_typed_load, flight_files.TYPED_RECORDS_SQL),
    (flight_files.carrier_monthly_report_job, flight_files.MONTHLY_REPORT_SQL),
    (flight_files.two_leg_delay_job, flight_files.TWO_LEG_DELAY_SQL),
    (flight_files.two_leg_date_range_job, flight_files.TWO_LEG_DATE_RANGE_SQL),
    (flight_files.first_leg_export_job, flight_files.FIRST_LEGS_SQL),
    (store.store_replace_job, store.REPLACED_STORE_SQL),
    (store.store_upsert_job, store.UPSERTED_STORE_SQL),
    (store.store_checked_load_job, store.CHECKED_LOAD_SQL),
    (store.store_filter_export_job, store.EXPORTED_SCANS_SQL),
    (store.store_monthly_report_job, store.STORE_MONTHLY_REPORT_SQL),
    (store.store_unpack, store.UNPACKED_STORE_SQL),
    (store.store_range_scan, store.STORE_RANGE_SQL),
    (store.store_key_collisions, store.KEY_COLLISIONS_SQL),
    (store.store_change_log, store.CHANGE_LOG_SQL),
    (store.store_version_history, store.VERSION_HISTORY_SQL),
    (store.store_report_reconciliation, store.RECONCILIATION_SQL),
    (store.monthly_totals_refresh, store.REFRESHED_TOTALS_SQL),
    (delays.flight_consistency_audit, delays.CONSISTENCY_AUDIT_SQL),
    (delays.latest_flight_records, delays.CURRENT_RECORDS_SQL),
    (delays.carrier_month_delays, delays.CARRIER_MONTHS_SQL),
    (delays.carrier_sorted_flights, delays.CARRIER_SEQUENCE_SQL),
    (delays.delay_rollup, delays.PUNCTUALITY_ROLLUP_SQL),
    (delays.carrier_month_ranking, delays.MONTHLY_RANKING_SQL),
    (delays.delay_cause_shares, delays.CAUSE_SHARES_SQL),
    (delays.worst_routes, delays.WORST_ROUTES_SQL),
    (delays.airport_rolling_delay, delays.ROLLING_DELAY_SQL),
    (delays.aircraft_delay_chains, delays.DELAY_CHAINS_SQL),
    (connections.tagged_legs, connections.TAGGED_LEGS_SQL),
    (connections.two_leg_delay, connections.TWO_LEG_TOTALS_SQL),
    (connections.two_leg_pairs, connections.TWO_LEG_PAIRS_SQL),
    (connections.two_leg_by_stop, connections.STOPS_RANKED_SQL),
    (connections.two_leg_carrier_percentiles, connections.CARRIER_PERCENTILES_SQL),
    (connections.two_leg_all_markets, connections.ALL_MARKETS_SQL),
    (connections.trip_request_delays, connections.TRIP_REQUESTS_SQL),
    (connections.hub_connection_totals, connections.HUB_TOTALS_SQL),
    (connections.approx_connection_delay_quantiles, connections.HUB_PERCENTILES_SQL),
    (connections.next_connection, connections.NEXT_CONNECTIONS_SQL),
    (connections.three_leg_delay, connections.THREE_LEG_TOTALS_SQL),
    (connections.overnight_connections, connections.TIMED_CONNECTIONS_SQL),
    (connections.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    (connections.cancelled_flight_rebooking, connections.REPLACEMENTS_SQL),
    (networks.fewest_legs, networks.FEWEST_LEGS_SQL),
    (networks.earliest_arrival, networks.EARLIEST_ARRIVALS_SQL),
    (networks.any_leg_delay, networks.DELAY_BY_LEGS_SQL),
    (models.route_delay_forecast, models.ROUTE_FORECAST_SQL),
    (streams.stream_word_count, streams.STREAMED_WORD_COUNTS_SQL),
    (streams.stream_index_top_docs, streams.STREAMED_INDEX_SQL),
    (streams.stream_index_edits, index.EDITED_INDEX_SQL),
    (streams.stream_saved_search_alerts, streams.ALERTS_SQL),
    (streams.stream_search_term_trends, streams.SEARCH_TRENDS_SQL),
    (streams.stream_carrier_month_delays, streams.CURRENT_CARRIER_MONTHS_SQL),
    (streams.stream_two_leg_totals, streams.DAILY_TWO_LEG_TOTALS_SQL),
    (streams.stream_airport_delay_windows, streams.AIRPORT_WINDOWS_SQL),
    (streams.stream_store_upsert, streams.STREAMED_STORE_SQL),
]

pytestmark = pytest.mark.parametrize(
    "query, sql", CASES, ids=[case[0].__name__ for case in CASES]
)


@contextmanager
def comparing(request, spark, data_dir):
    """Run a class's selected comparisons in a thread pool and yield the futures, keyed by query.

    On small tables, single-threaded query planning dominates the runtime, so running the
    queries concurrently is much faster.
    """

    def run_comparison(query, sql):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case["query"]: pool.submit(run_comparison, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, sample_dir):
        with comparing(request, spark, sample_dir) as futures:
            yield futures

    def test_matches(self, comparisons, query, sql):
        comparisons[query].result()


class TestOnAwkwardTablesWithThePlansForHugeInput:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, awkward_dir):
        with session_settings(spark, LARGE_SCALE_CONF), comparing(
            request, spark, awkward_dir
        ) as futures:
            yield futures

    def test_matches(self, comparisons, awkward_dir, query, sql):
        assert fetch_sql_rows(
            awkward_dir, sql
        ), "the made-up tables should give this query some work"
        comparisons[query].result()
