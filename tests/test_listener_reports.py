"""Payouts, skips, the report cube and guest sessions against DuckDB SQL over plain-Python bronze rows."""

import datetime as dt

import pytest

from eventlake.feeds import PAGE_VIEW
from eventlake.jobs import reports
from eventlake.plans.cube import LISTENING_CUBE_SQL
from eventlake.plans.revenue import ARTIST_PAYOUTS_SQL, artist_payouts
from eventlake.plans.skips import SONG_SKIP_RATES_SQL, song_skip_rates
from tests.compare import assert_same
from tests.test_reports_reference import con


@pytest.mark.parametrize("name, sql", [
    ("artist_payouts", ARTIST_PAYOUTS_SQL), ("song_skip_rates", SONG_SKIP_RATES_SQL),
    ("listening_report_cube", LISTENING_CUBE_SQL)])
def test_equals_sql(spark, con, data_root, name, sql):
    fields = ", ".join(PAGE_VIEW.bronze_schema.fieldNames())
    con.execute(f"CREATE OR REPLACE VIEW page_view_distinct AS SELECT DISTINCT {fields} FROM page_view")
    got = getattr(reports, name)(spark, f"{data_root}/odd")
    assert_same(got, con.execute(sql).fetchdf())


def test_cents_left_over_go_to_the_largest_fractions(spark):
    # Made-up plays. User 1: 100 cents over 3 equal shares; user 2: shares of 66.67 and 33.33.
    plays = [(1, "b"), (1, "a"), (1, "c"), (2, "b"), (2, "b"), (2, "a")]
    rows = [(u, a, "paid", "2026-03-01") for u, a in plays] + [
        (3, "a", "free", "2026-03-01"), (3, "a", "paid", "1999-12-31"), (3, None, "paid", "2026-03-01"),
        (4, "z", "paid", "2026-04-01"), (None, "a", "paid", "2026-03-01"), (3, "a", "paid", None)]
    got = artist_payouts(spark.createDataFrame(rows, "userId long, artist string, level string, date string"), 100)
    assert {tuple(r) for r in got.collect()} == {
        ("2026-03", "a", 2, 2, 34 + 33), ("2026-03", "b", 3, 2, 33 + 67), ("2026-03", "c", 1, 1, 33),
        ("2026-04", "z", 1, 1, 100)}


def test_skips_across_hours_and_equal_starts(spark):
    # Made-up plays: two start together, the next song comes two hours later.
    t = dt.datetime(2026, 3, 1)
    rows = [(1, 0, t, "a", "x", 10.0), (1, 0, t, "a", "y", 9000.0), (1, 7_200_500, t, "a", "x", 5.0),
            (2, 0, t, "a", "x", 5.0), (2, 4_000, t, "b", "x", 5.0), (None, 1, t, "a", "x", 5.0)]
    got = song_skip_rates(spark.createDataFrame(
        rows, "sessionId long, ts long, event_time timestamp, artist string, song string, duration double"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", "x", 3, 2, 1, 0.5, 14.0), ("a", "y", 1, 1, 1, 1.0, 7200.5), ("b", "x", 1, 0, 0, None, 0.0)}
