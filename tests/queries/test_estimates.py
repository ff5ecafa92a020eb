"""Check approximate queries against exact results."""

from bisect import bisect_left, bisect_right


def test_approx_day_cardinality(tables):
    exact = tables.sql(
        """SELECT if(grouping(day_id) = 1, 'all', 'day'), coalesce(day_id, ''), count(*), count(DISTINCT key),
                  count(DISTINCT substr(key, 1, 10))
           FROM (SELECT day_id, split_part(line_text, ',', 1) AS key FROM day_lines) GROUP BY ROLLUP (day_id)"""
    )
    estimated = tables.query("approx_day_cardinality").collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert all(
            abs(estimate - n) <= max(2, 0.05 * n)
            for estimate, n in zip(actual[3:], expected[3:])
        )


def test_approx_arrival_delays(tables):
    exact = tables.sql(
        """SELECT date_trunc('hour', received_at), list_sort(list((epoch_us(received_at) - epoch_us(gps_time)) / 1e6))
           FROM (SELECT DISTINCT * FROM gps_readings WHERE gps_time IS NOT NULL) GROUP BY 1"""
    )
    estimated = tables.query("approx_arrival_delays").collect()
    for actual, (hour, delays) in zip(sorted(estimated), sorted(exact), strict=True):
        assert (actual.hour_start, actual.n_readings, actual.max_s) == (
            hour,
            len(delays),
            delays[-1],
        )
        assert actual.p50_s <= actual.p90_s <= actual.p99_s
        for quantile, estimate in (
            (0.5, actual.p50_s),
            (0.9, actual.p90_s),
            (0.99, actual.p99_s),
        ):
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.005) * len(delays)
            assert bisect_right(delays, estimate) >= (quantile - 0.005) * len(delays)
