"""Check change point detection against exhaustive search and on a synthetic shift in delays."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, groupby, pairwise
from statistics import pvariance

import pytest

from tests.compare import assert_rows, fetch_sql_rows
from tests.samples import append_rows
from wordwing.jobs.models import find_delay_shifts
from wordwing.models.change_points import find_change_points
from wordwing.queries.models import carrier_delay_change_points

NEW_YEAR = date(2008, 1, 1)


def enumerate_segmentations(start, n_days, min_days):
    yield [start, n_days]
    for boundary in range(start + min_days, n_days - min_days + 1):
        yield from (
            [start, *rest]
            for rest in enumerate_segmentations(boundary, n_days, min_days)
        )


def spread(delays):
    return sum(delay**2 for delay in delays) - Fraction(sum(delays) ** 2, len(delays))


@pytest.mark.parametrize("min_days, longest", [(1, 9), (2, 14), (3, 19), (7, 34)])
def test_change_points_match_exhaustive_search_including_ties(min_days, longest):
    rng = random.Random(min_days)
    for _ in range(150):
        levels = [
            level
            for _ in range(longest)
            for level in [rng.randrange(3)] * rng.randint(1, 6)
        ]
        days = [
            [level] * rng.choice([1, 1, 3])
            for level in levels[: rng.randint(1, longest)]
        ]
        penalty = rng.choice([0, 0.5, 1, 3])

        def sort_key(boundaries):
            segments = (sum(days[start:end], []) for start, end in pairwise(boundaries))
            return (
                sum(spread(delays) + Fraction(penalty) for delays in segments),
                len(boundaries),
                boundaries,
            )

        expected = min(enumerate_segmentations(0, len(days), min_days), key=sort_key)
        counts = list(accumulate(map(len, days), initial=0))
        for shift in (0, 2 * 10**9):
            totals = list(
                accumulate((sum(day) + shift * len(day) for day in days), initial=0)
            )
            assert find_change_points(counts, totals, penalty, min_days) == expected


def test_detects_shift_and_does_not_split_constant_or_short_series(spark, tmp_path):
    def make_record(carrier, day, delay, cancelled=0):
        flight_date = None if day is None else NEW_YEAR + timedelta(2 * day)
        columns = "unique_carrier", "flight_date", "arr_delay_minutes", "cancelled"
        return dict(zip(columns, (carrier, flight_date, delay, cancelled)))

    def make_segment(carrier, segment_number, first_day, last_day, n_flights, delay):
        date_bounds = (NEW_YEAR + timedelta(2 * day) for day in (first_day, last_day))
        return carrier, segment_number, *date_bounds, n_flights, delay

    rows = [
        make_record("AA", n, 30 * (17 <= n < 29) + noise)
        for n in range(50)
        for noise in (0, 9, 9)
    ]
    rows += [make_record("aa", n, 2**31 - 1) for n in range(40)]
    rows += [make_record("ZZ", n, 130 * (n > 5)) for n in range(13)]
    rows += [make_record("AA", 3, 999, 1), make_record("AA", 3, None)]
    rows += [make_record("AA", None, 9), make_record(None, 1, 1)]
    assert_rows(
        find_delay_shifts(
            spark, append_rows(tmp_path, "flights", rows), f"{tmp_path}/out"
        ),
        [
            make_segment("AA", 1, 0, 16, 51, 6.0),
            make_segment("AA", 2, 17, 28, 36, 36.0),
            make_segment("AA", 3, 29, 49, 63, 6.0),
            make_segment("aa", 1, 0, 39, 40, 2.0**31 - 1),
            make_segment("ZZ", 1, 0, 12, 13, 70.0),
        ],
    )


def test_sample_change_points_match_unpruned_search(spark, sample_dir):
    daily_delays_sql = """
        SELECT unique_carrier, flight_date, list(arr_delay_minutes) FROM flights
        WHERE cancelled = 0 AND (unique_carrier || flight_date || arr_delay_minutes) IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    expected = []
    for carrier, rows in groupby(
        fetch_sql_rows(sample_dir, daily_delays_sql), key=lambda row: row[0]
    ):
        _, dates, days = zip(*rows)
        all_delays = sum(days, ())
        penalty = Fraction(2 * pvariance(all_delays) * math.log(len(all_delays)))
        best = {len(days): (0, 0, [])}
        for start in range(max(len(days) - 7, 0), -1, -1):
            best[start] = min(
                (
                    cost + spread(sum(days[start:end], ())) + penalty,
                    n + 1,
                    [end, *boundaries],
                )
                for end, (cost, n, boundaries) in best.items()
                if end >= min(start + 7, len(days))
            )
        for segment_number, (start, end) in enumerate(pairwise([0, *best[0][2]]), 1):
            delays = sum(days[start:end], ())
            mean = sum(delays) / len(delays)
            expected.append(
                (
                    carrier,
                    segment_number,
                    dates[start],
                    dates[end - 1],
                    len(delays),
                    mean,
                )
            )
    assert_rows(carrier_delay_change_points(spark, sample_dir), expected)
