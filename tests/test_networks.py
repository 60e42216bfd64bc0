"""Test PageRank against a direct linear solve, and itineraries against hand-computed results."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows
from tests.samples import make_flight, create_df
from tests.settings import session_settings
from wordwing.operators import itineraries, pagerank
from wordwing.plans import limits
from wordwing.queries import networks
from wordwing.queries.delays import FLOWN_CTE
from wordwing.queries.index import BIGRAMS_CTE

DAY, MONTH = date(2008, 1, 15), date(2008, 1, 1)


def solve_pagerank(weights):
    """Compute PageRank from a {(src, dst): weight} mapping by solving the linear system."""
    node_ids = {
        node: n for n, node in enumerate({node for edge in weights for node in edge})
    }
    n_nodes = len(node_ids)
    adjacency = np.zeros((n_nodes, n_nodes))
    for (src, dst), weight in weights.items():
        adjacency[node_ids[dst], node_ids[src]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(n_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_ids,
            np.linalg.solve(coefficients, np.full(n_nodes, 0.15 / n_nodes)).tolist(),
        )
    )


def expected_term_scores(bigrams):
    weights = Counter(edge for a, b in bigrams if a != b for edge in ((a, b), (b, a)))
    degrees = Counter(src for src, _ in weights)
    return [
        (term, degrees[term], score) for term, score in solve_pagerank(weights).items()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_airport_pagerank_matches_direct_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    routes_sql = f"WITH {FLOWN_CTE} SELECT month_start, origin, dest FROM flown"
    edges_by_month = defaultdict(Counter)
    for month, origin, dest in fetch_sql_rows(data_dir, routes_sql):
        edges_by_month[month][origin, dest] += 1
    expected = [
        (month, *airport_score)
        for month, edges in edges_by_month.items()
        for airport_score in solve_pagerank(edges).items()
    ]
    assert_rows(networks.airport_rank(spark, data_dir), expected)


def test_month_exceeding_task_row_limit_matches_direct_solution(spark):
    edges = Counter(
        {("a", "b"): 1, ("b", "a"): 1, ("b", "z"): 300, ("c", "a"): 2, ("a", "z"): 9}
    )
    flights = [make_flight(n, *edge) for n, edge in enumerate(edges.elements())]
    flights.append(make_flight(0, "loop", "loop", flight_date=date(2008, 2, 2)))
    with session_settings(spark, {limits.ROWS_PER_TASK_KEY: "1"}):
        scores_df = pagerank.compute_airport_pagerank(
            create_df(spark, "flights", flights)
        )
    expected = [
        (MONTH, *airport_score) for airport_score in solve_pagerank(edges).items()
    ]
    assert_rows(
        scores_df, [*expected, (date(2008, 2, 1), "loop", 1.0)], pagerank.TOLERANCE
    )


def test_loose_tolerance_gives_same_scores_for_small_and_large_months(spark):
    edges = [("a", "b"), ("b", "a"), ("b", "z"), ("c", "a")]
    flights_df = create_df(
        spark, "flights", [make_flight(n, *edge) for n, edge in enumerate(edges)]
    )
    approx_rows = pagerank.compute_airport_pagerank(flights_df, tolerance=0.5).collect()
    with session_settings(spark, {limits.ROWS_PER_TASK_KEY: "1"}):
        assert_rows(
            pagerank.compute_airport_pagerank(flights_df, tolerance=0.5), approx_rows
        )
    exact_scores = solve_pagerank(Counter(edges))
    assert (
        1e-3
        < max(abs(row.score / exact_scores[row.airport] - 1) for row in approx_rows)
        < 0.5
    )


def test_term_pagerank_matches_direct_solution(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = expected_term_scores(
        fetch_sql_rows(data_dir, f"WITH {BIGRAMS_CTE} FROM neighbours")
    )
    assert_rows(networks.term_graph_rank(spark, data_dir), expected, pagerank.TOLERANCE)


@pytest.mark.usefixtures("as_if_huge")
def test_term_pagerank_with_high_degree_node_split_into_chunks(spark):
    star_edges = [("hub", f"leaf{n}") for n in range(20)]
    bigrams = [*star_edges, ("leaf0", "hub"), ("lone", "pair"), ("same", "same")]
    bigrams_df = spark.createDataFrame(
        [(*bigram, 1) for bigram in bigrams], ["term", "next_term", "n"]
    )
    assert_rows(
        pagerank.compute_term_pagerank(bigrams_df),
        expected_term_scores(bigrams),
        pagerank.TOLERANCE,
    )


def test_fewest_legs_has_no_path_length_limit(spark):
    flights_df = create_df(
        spark, "flights", [make_flight(n, f"s{n}", f"s{n + 1}") for n in range(40)]
    )
    expected = [(MONTH, f"s{a}", f"s{b}", b - a) for b in range(41) for a in range(b)]
    assert_rows(itineraries.fewest_legs(flights_df), expected)


def test_earliest_arrival_breaks_ties_by_fewest_legs(spark):
    flights = [
        make_flight(1, "ORD", "A", 600, 700),
        make_flight(2, "A", "B", 701, 800),
        make_flight(3, "ORD", "B", 600, 900),
        make_flight(4, "B", "C", 1000, 1100),
        make_flight(5, "C", "D", 1100, 1200),
        make_flight(6, "C", "E", 2300, 100),
        make_flight(7, "A", "B", 600, 700, flight_date=date(2008, 1, 16)),
    ]
    assert_rows(
        itineraries.find_earliest_arrivals(create_df(spark, "flights", flights)),
        [(DAY, "a", 700, 1), (DAY, "b", 800, 2), (DAY, "c", 1100, 2)],
    )


def test_counts_trips_without_enumerating_them(spark):
    airports = ["ORD", *"AB" * 15, "JFK"]
    flights = [
        make_flight(0, origin, dest, 10 * leg, 10 * leg + 5, delay)
        for leg, (origin, dest) in enumerate(zip(airports, airports[1:]))
        for delay in range(1, 11)
    ]
    trip_totals_df = itineraries.aggregate_delay_by_leg_count(
        create_df(spark, "flights", flights)
    )
    assert_rows(trip_totals_df.filter("n_legs = 31"), [(DAY, 31, 1e31, 31 * 5.5, 31)])


@pytest.mark.parametrize(
    "query, sql",
    [
        (networks.fewest_legs, networks.FEWEST_LEGS_SQL),
        (networks.earliest_arrival, networks.EARLIEST_ARRIVALS_SQL),
        (networks.any_leg_delay, networks.DELAY_BY_LEGS_SQL),
    ],
    ids=["fewest_legs", "earliest_arrival", "any_leg_delay"],
)
def test_task_local_solvers_match_sql_on_edge_case_flights(
    spark, awkward_dir, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


@pytest.mark.usefixtures("as_if_huge")
def test_large_graph_iterations_do_not_shuffle_edges(spark, capsys):
    edges_df = spark.createDataFrame(
        [("a", "b", 1.0), ("b", "a", 1.0)], ["name", "target", "weight"]
    )
    with pagerank.Graph.of(edges_df).in_place() as graph:
        graph.chunks.count()
        graph.with_inflow(graph.start(y=1.0), "y").explain()
    plan = capsys.readouterr().out
    plan_above_edge_scan = plan[
        plan.rindex("SortMergeJoin") : plan.index("InMemoryTableScan")
    ]
    assert plan_above_edge_scan and "Exchange" not in plan_above_edge_scan
