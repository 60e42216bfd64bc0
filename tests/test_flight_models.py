"""Tests for flight estimates and models, using brute-force references and held-out data."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.samples import append_rows, make_flight, create_df
from wordwing.jobs import models as jobs
from wordwing.models import delay_regression, late_arrivals
from wordwing.queries import connections, delays, models


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_delay_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""WITH {delays.FLOWN_CTE}
              SELECT origin, year(flight_date), list(delay) FROM flown GROUP BY ALL"""
    delays_by_group = {
        (origin, year): np.array(values)
        for origin, year, values in fetch_sql_rows(data_dir, sql)
    }
    estimates = delays.approx_delay_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(delays_by_group)
    for row in estimates:
        values = delays_by_group[row.origin, row.flight_year]
        assert row.n == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values < estimate).mean() <= quantile + 0.005
            assert (values <= estimate).mean() >= quantile - 0.005


@pytest.mark.parametrize(
    "query, sql",
    [
        (connections.two_leg_all_markets, connections.ALL_MARKETS_SQL),
        (connections.two_leg_carrier_percentiles, connections.CARRIER_PERCENTILES_SQL),
        (connections.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    ],
    ids=["markets", "percentiles", "missed"],
)
def test_connection_queries_match_sql_with_skewed_hub(spark, tmp_path, query, sql):
    rng = random.Random(3)
    routes = [("ORD", "HUB"), ("AAA", "HUB"), ("HUB", "JFK"), ("HUB", "AAA")]
    flights = [
        make_flight(
            n,
            *rng.choice(routes),
            *rng.choices(range(-50, 2600, 25), k=2),
            delay=rng.randrange(9),
            crs_dep_time=f"{rng.randrange(24):02}{rng.randrange(0, 60, 5):02}",
            crs_elapsed_time=60,
            dep_delay=rng.randrange(-10, 60, 5),
            arr_delay=rng.randrange(-10, 200, 5),
            flight_date=date(2008, 1, rng.choice([15, 15, 16])),
        )
        for n in range(2500)
    ]
    append_rows(tmp_path, "flights", flights)
    assert_matches_sql(query(spark, str(tmp_path)), tmp_path, sql)


def fit_reference_ridge(rows):
    """Return the ridge intercept, slopes and RMSE, using least squares on a penalty-augmented matrix."""
    data = np.array(rows, float)
    design = np.column_stack([np.ones(len(data)), data[:, :3]])
    target = data[:, 3]
    augmented = np.vstack([design, np.eye(4)[1:]])
    coefficients = np.linalg.lstsq(augmented, np.append(target, np.zeros(3)))[0]
    return *coefficients.tolist(), math.sqrt(
        np.mean((design @ coefficients - target) ** 2)
    )


def test_regression_matches_least_squares_reference(spark, sample_dir):
    sql = """SELECT unique_carrier, dep_delay, taxi_out, distance_miles, arr_delay
             FROM flights WHERE cancelled = 0 AND diverted = 0"""
    rows_by_carrier = defaultdict(list)
    for carrier, *values in fetch_sql_rows(sample_dir, sql):
        if None not in (carrier, *values):
            rows_by_carrier[carrier].append(values)
    expected = [
        (name, len(rows), *fit_reference_ridge(rows))
        for name, rows in rows_by_carrier.items()
        if len(rows) >= 30
    ]
    assert_rows(models.arrival_delay_regression(spark, sample_dir), expected)


def test_regression_with_constant_and_collinear_predictors(spark):
    flights = [
        make_flight(
            n,
            dep_delay=x,
            taxi_out=x,
            distance_miles=2_000_000_000,
            arr_delay=2 * x + 7,
        )
        for n, x in enumerate([-1000, 1000] * 15)
    ]
    flights += [row | {"unique_carrier": "few"} for row in flights[:29]]
    slope = 60_000_000 / 60_000_001
    expected = [("AA", 30, 7.0, slope, slope, 0.0, 2000 / 60_000_001)]
    assert_rows(
        delay_regression.fit_per_carrier(create_df(spark, "flights", flights)), expected
    )


def test_late_arrival_auc_and_calibration_on_holdout_year(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.1/flights.parquet"
    predictions = jobs.predict_late_arrivals(
        spark, source, f"{tmp_path}/out"
    ).toPandas()
    n_late = predictions.late.sum()
    n_on_time = (~predictions.late).sum()
    auc = (
        predictions.p_late.rank()[predictions.late].mean() - (n_late + 1) / 2
    ) / n_on_time
    assert auc >= 0.63
    assert abs(predictions.p_late.mean() - predictions.late.mean()) <= 0.03
    assert predictions.record_id.is_unique

    metrics = spark.read.parquet(f"{tmp_path}/out/quality").first()
    assert metrics.n_flights == len(predictions)
    assert metrics.auc == pytest.approx(auc, abs=1e-3)


def test_late_arrival_predictions_have_no_target_leakage(spark, awkward_dir, tmp_path):
    source = f"{awkward_dir}/flights.parquet"
    altered_source = f"{tmp_path}/altered.parquet"
    is_holdout = F.col("flight_date") >= F.lit(jobs.CUTOFF_DATE)
    outcome_cols = (
        "dep_time",
        "arr_time",
        "dep_delay",
        "arr_delay",
        "arr_delay_minutes",
        "taxi_out",
    )
    altered_cols = {
        name: F.when(is_holdout, 50 - F.col(name)).otherwise(F.col(name))
        for name in outcome_cols
    }
    spark.read.parquet(source).withColumns(altered_cols).write.parquet(altered_source)
    before_df = jobs.predict_late_arrivals(spark, source, f"{tmp_path}/a").drop("late")
    after_df = jobs.predict_late_arrivals(spark, altered_source, f"{tmp_path}/b").drop(
        "late"
    )
    assert_rows(after_df, collect_sorted_rows(before_df))


def test_flights_are_scored_with_empty_training_set(spark, tmp_path):
    source = append_rows(
        tmp_path, "flights", [make_flight(1, delay=15, unique_carrier=None)]
    )
    assert_rows(
        jobs.predict_late_arrivals(spark, source, f"{tmp_path}/out"), [(1, True, 0.5)]
    )


def test_connection_risk_has_exact_counts_and_beats_baseline_on_holdout_year(
    spark, sample_dir, tmp_path
):
    model_df = jobs.learn_connection_risk(
        spark, f"{sample_dir}/flights.parquet", f"{tmp_path}/out"
    )
    counts_sql = f"""
        WITH {connections.PLANNED_CONNECTIONS_CTE}
        SELECT stop, if(wait < 60, wait // 15 * 15, least(wait // 30 * 30, 150)),
               count(*) FILTER (past), count(*) FILTER (past AND missed),
               count(*) FILTER (NOT past), count(*) FILTER (NOT past AND missed)
        FROM (SELECT *, leaves < epoch(DATE '2008-01-01') / 60 AS past FROM connections)
        WHERE NOT broken GROUP BY ALL"""
    observed_df = model_df.where("n_learned + n_held_out > 0").drop(
        "layover_to", "p_missed", "safe_layover"
    )
    assert_rows(
        observed_df.where("layover_from <= 180"), fetch_sql_rows(sample_dir, counts_sql)
    )
    assert not observed_df.where("layover_from > 180").isEmpty()

    for _, stop_bins in model_df.toPandas().sort_values("layover_from").groupby("stop"):
        assert (
            stop_bins.p_missed.is_monotonic_decreasing
            and stop_bins.p_missed.between(0, 1).all()
        )
        assert (
            (stop_bins.p_missed <= 0.05)
            == (stop_bins.layover_from >= stop_bins.safe_layover)
        ).all()
    metrics = spark.read.parquet(f"{tmp_path}/out/quality").first()
    assert metrics.brier_score < metrics.brier_flat


def test_late_arrival_fit_raises_if_not_converged(spark, sample_dir):
    examples_df = late_arrivals.build_examples(
        spark.read.parquet(f"{sample_dir}/flights.parquet")
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        late_arrivals.fit(examples_df, max_steps=2)


def test_adjusted_delays_match_full_ridge_solution(spark, awkward_dir):
    sql = f"""
        WITH {delays.FLOWN_CTE}
        SELECT month_start, delay, 'c' || unique_carrier, 'o' || origin || flight_date,
               'd' || dest || flight_date
        FROM flown WHERE unique_carrier IS NOT NULL"""
    flights = fetch_sql_rows(awkward_dir, sql)
    expected = []
    for month in {row[0] for row in flights}:
        month_rows = [row for row in flights if row[0] == month]
        feature_names = sorted({name for row in month_rows for name in row[2:]})
        x = np.array(
            [[name in row[2:] for name in feature_names] for row in month_rows], float
        )
        y = np.array([row[1] for row in month_rows], float)
        effects = np.linalg.solve(
            x.T @ x + np.eye(len(feature_names)), x.T @ (y - y.mean())
        )
        expected += [
            (
                month,
                name[1:],
                int(mask.sum()),
                float(y[mask].mean()),
                float(y.mean() + effect),
            )
            for name, mask, effect in zip(feature_names, x.T > 0, effects)
            if name[0] == "c"
        ]
    assert_rows(models.carrier_adjusted_delay(spark, awkward_dir), expected, 1e-7)
