"""Decode-based reports against DuckDB SQL over bronze rows built in plain Python.

Bronze rows come from the plain-Python decoder and time rules, not from Spark, so
the comparison checks both the decoding chain and each report's grouping, NULL
and repeat handling on the odd tables (NULLs, repeated rows and keys).
"""

import datetime as dt

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from eventlake.feeds import AUTH, LISTEN, PAGE_VIEW, STATUS_CHANGE
from eventlake.jobs import quality, reports
from tests.compare import assert_same
from tests.reference_decode import decode

EPOCH = dt.datetime(1970, 1, 1)
LO, HI = -62135596800000, 253402300799999


def _time(ts):
    if ts is None or not LO <= ts <= HI:
        return None, None, None
    secs = ts // 1000 if ts >= 0 else -((-ts) // 1000)  # toward zero
    t = EPOCH + dt.timedelta(seconds=secs)
    return t, t.strftime("%Y-%m-%d") if t.year >= 1000 else f"{t.year:04d}-{t.month:02d}-{t.day:02d}", t.hour


def bronze_frame(path, feed, table):
    src = pq.read_table(f"{path}/{table}.parquet").to_pylist()
    rows = []
    for r in src:
        values = decode(r["value"], feed.fields)
        rec = dict(zip(feed.field_names, values))
        rec["event_time"], rec["date"], rec["hour"] = _time(rec["ts"])
        rec["partition"], rec["offset"] = r["partition"], r["offset"]
        rec["timestamp"] = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        rows.append(rec)
    cols = feed.field_names + ["event_time", "date", "hour", "partition", "offset", "timestamp"]
    df = pd.DataFrame(rows, columns=cols)
    for n, t in feed.fields:
        if t in ("int", "bigint"):
            df[n] = df[n].astype("Int64")
        if t == "boolean":
            df[n] = df[n].astype("boolean")
    df["hour"] = df["hour"].astype("Int64")
    return df


@pytest.fixture(scope="module")
def con(data_root):
    path = f"{data_root}/odd"
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for name, feed, table in [("listen", LISTEN, "listen_messages"),
                              ("page_view", PAGE_VIEW, "page_view_messages"),
                              ("auth", AUTH, "auth_messages"),
                              ("status_change", STATUS_CHANGE, "status_change_messages")]:
        c.register(name, bronze_frame(path, feed, table))
    bronze = [f.name for f in LISTEN.bronze_schema.fields]
    c.execute(f"CREATE VIEW listen_distinct AS SELECT DISTINCT {', '.join(bronze)} FROM listen")
    return c


SQL = {
    "top_songs_daily": """
        WITH s AS (SELECT date, artist, song, count(*) AS plays, count(DISTINCT userId) AS users
                   FROM listen_distinct WHERE date IS NOT NULL AND artist IS NOT NULL
                   AND song IS NOT NULL GROUP BY ALL),
        r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY plays DESC, artist, song) AS rank FROM s)
        SELECT date, CAST(rank AS INTEGER) AS rank, artist, song, plays, users FROM r WHERE rank <= 10""",
    "hourly_feed_volume": """
        SELECT topic, date, hour, count(*) AS rows, count(DISTINCT userId) AS users FROM (
          SELECT 'status_change_events' AS topic, date, hour, userId FROM status_change UNION ALL
          SELECT 'page_view_events', date, hour, userId FROM page_view UNION ALL
          SELECT 'auth_events', date, hour, userId FROM auth UNION ALL
          SELECT 'listen_events', date, hour, userId FROM listen) GROUP BY ALL""",
    "daily_active_users": """
        WITH a AS (
          SELECT 'status_change_events' AS topic, date, CAST(userId AS BIGINT) AS u FROM status_change UNION ALL
          SELECT 'page_view_events', date, userId FROM page_view UNION ALL
          SELECT 'auth_events', date, userId FROM auth UNION ALL
          SELECT 'listen_events', date, userId FROM listen)
        SELECT date, topic, count(DISTINCT u) AS users FROM a
        WHERE date IS NOT NULL AND u IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT date, 'all', count(DISTINCT u) FROM a WHERE date IS NOT NULL AND u IS NOT NULL GROUP BY date""",
    "session_summary": """
        WITH p AS (SELECT DISTINCT * EXCLUDE (partition, "offset", timestamp) FROM page_view
                   WHERE sessionId IS NOT NULL AND event_time IS NOT NULL),
        l AS (SELECT DISTINCT * EXCLUDE (partition, "offset", timestamp) FROM listen
              WHERE sessionId IS NOT NULL AND event_time IS NOT NULL),
        u AS (SELECT CAST(sessionId AS BIGINT) AS sessionId, CAST(userId AS BIGINT) AS userId,
                     event_time, level, false AS is_listen, NULL::DOUBLE AS duration FROM p
              UNION ALL SELECT sessionId, userId, event_time, level, true, duration FROM l)
        SELECT sessionId, max(userId) AS userId, min(event_time) AS start_time,
               max(event_time) AS end_time, count(*) FILTER (WHERE NOT is_listen) AS pages,
               count(*) FILTER (WHERE is_listen) AS plays,
               sum(duration) FILTER (WHERE is_listen) AS seconds,
               count(DISTINCT level) AS levels
        FROM u GROUP BY sessionId""",
    "listen_without_page_view": """
        WITH l AS (SELECT sessionId, itemInSession, ts, userId, event_time, 1 AS f FROM listen
                   WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL AND ts IS NOT NULL),
        v AS (SELECT CAST(sessionId AS BIGINT), itemInSession, ts, CAST(userId AS BIGINT),
                     event_time, 0 FROM page_view
              WHERE page = 'NextSong' AND sessionId IS NOT NULL AND itemInSession IS NOT NULL
              AND ts IS NOT NULL),
        a AS (SELECT * FROM l UNION ALL SELECT * FROM v)
        SELECT sessionId, itemInSession, ts,
               CASE WHEN max(f) = 1 THEN 'listen_only' ELSE 'view_only' END AS side,
               max(userId) AS userId, min(event_time) AS event_time
        FROM a GROUP BY sessionId, itemInSession, ts HAVING max(f) = min(f)""",
    "error_page_rate": """
        SELECT date, page, count(*) AS requests,
               count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
               count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
               count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*) AS error_rate
        FROM (SELECT DISTINCT * EXCLUDE (partition, "offset", timestamp) FROM page_view
              WHERE date IS NOT NULL AND page IS NOT NULL) GROUP BY ALL""",
    "auth_failure_rate_hourly": """
        SELECT date, hour, count(*) AS attempts, count(*) FILTER (WHERE NOT success) AS failures,
               count(*) FILTER (WHERE success IS NULL) AS unknown,
               CASE WHEN count(*) - count(*) FILTER (WHERE success IS NULL) <> 0 THEN
                 count(*) FILTER (WHERE NOT success) /
                 (count(*) - count(*) FILTER (WHERE success IS NULL)) END AS failure_rate,
               count(DISTINCT userId) AS users
        FROM (SELECT DISTINCT * EXCLUDE (partition, "offset", timestamp) FROM auth
              WHERE date IS NOT NULL) GROUP BY ALL""",
    "level_change_daily": """
        WITH d AS (SELECT *, row_number() OVER (PARTITION BY userId, sessionId, ts, page) AS r
                   FROM status_change WHERE date IS NOT NULL)
        SELECT date, page, count(*) AS changes, count(DISTINCT userId) AS users
        FROM d WHERE r = 1 GROUP BY ALL""",
    "listening_time_per_user_day": """
        SELECT userId, date, count(*) AS plays, sum(duration) AS seconds,
               count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL
                                   THEN (artist, song) END) AS distinct_songs,
               count(*) FILTER (WHERE level = 'paid') AS paid_plays
        FROM listen_distinct WHERE date IS NOT NULL AND userId IS NOT NULL GROUP BY ALL""",
    "paid_free_listen_share": """
        WITH g AS (SELECT date, level, count(*) AS plays, sum(duration) AS seconds
                   FROM listen_distinct WHERE date IS NOT NULL GROUP BY ALL)
        SELECT date, level, plays, seconds, plays / sum(plays) OVER (PARTITION BY date) AS share
        FROM g""",
    "listen_heatmap": """
        SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, hour, count(*) AS plays,
               count(DISTINCT userId) AS users
        FROM listen_distinct WHERE date IS NOT NULL GROUP BY ALL""",
    "geo_listen_grid": """
        SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell,
               count(*) AS plays, count(DISTINCT userId) AS users, count(DISTINCT city) AS cities
        FROM listen_distinct WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL""",
    "top_artists_by_state": """
        WITH s AS (SELECT state, artist, count(*) AS plays FROM listen_distinct
                   WHERE date IS NOT NULL AND artist IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
        r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY plays DESC, artist) AS rank FROM s)
        SELECT state, CAST(rank AS INTEGER) AS rank, artist, plays FROM r WHERE rank <= 5""",
    "song_play_counts": """
        SELECT artist, song, count(*) AS plays, count(DISTINCT userId) AS users,
               sum(duration) AS seconds, min(event_time) AS first_played,
               max(event_time) AS last_played
        FROM listen_distinct WHERE date IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
        GROUP BY ALL""",
    "user_agent_share": """
        SELECT userAgent, count(*) AS views, count(DISTINCT userId) AS users,
               count(*) FILTER (WHERE userId IS NULL) AS guest_views
        FROM (SELECT DISTINCT * EXCLUDE (partition, "offset", timestamp) FROM page_view
              WHERE userAgent IS NOT NULL) GROUP BY ALL""",
    "weekly_retention_cohorts": """
        WITH w AS (SELECT DISTINCT userId, date_trunc('week', event_time)::DATE AS week FROM listen
                   WHERE userId IS NOT NULL AND event_time IS NOT NULL),
        f AS (SELECT userId, min(week) AS cohort FROM w GROUP BY userId),
        s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
        SELECT CAST(f.cohort AS VARCHAR) AS cohort_week,
               CAST((w.week - f.cohort) / 7 AS INTEGER) AS week_offset,
               count(*) AS users, any_value(cohort_size) AS cohort_size
        FROM w JOIN f USING (userId) JOIN s USING (cohort) GROUP BY ALL""",
    "churned_users": """
        WITH c AS (SELECT CAST(userId AS BIGINT) AS userId, event_time, level,
                          row_number() OVER (PARTITION BY userId ORDER BY event_time, level) AS r
                   FROM status_change WHERE page = 'Cancellation Confirmation'
                   AND userId IS NOT NULL AND event_time IS NOT NULL),
        f AS (SELECT userId, event_time AS cancelled_at, level FROM c WHERE r = 1)
        SELECT f.userId, cancelled_at, f.level,
               count(l.event_time) FILTER (WHERE l.event_time < cancelled_at) AS plays_before,
               count(l.event_time) FILTER (WHERE l.event_time >= cancelled_at) AS plays_after
        FROM f LEFT JOIN listen_distinct l ON l.userId = f.userId GROUP BY ALL""",
    "new_registrations_daily": """
        WITH a AS (
          SELECT CAST(userId AS BIGINT) AS u, registration, event_time FROM status_change UNION ALL
          SELECT userId, registration, event_time FROM page_view UNION ALL
          SELECT userId, registration, event_time FROM auth UNION ALL
          SELECT userId, registration, event_time FROM listen),
        r AS (SELECT u, registration, row_number() OVER (PARTITION BY u ORDER BY
                event_time DESC NULLS LAST, registration DESC) AS k
              FROM a WHERE u IS NOT NULL AND registration IS NOT NULL)
        SELECT strftime(make_timestamp(CAST(trunc(registration / 1000) AS BIGINT) * 1000000),
                        '%Y-%m-%d') AS reg_date, count(*) AS users
        FROM r WHERE k = 1 GROUP BY ALL""",
}

JOBS = {name: getattr(reports, name) for name in SQL if hasattr(reports, name)}


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference(spark, data_root, con, name):
    assert_same(JOBS[name](spark, f"{data_root}/odd"), con.execute(SQL[name]).fetchdf())


_ALL = """
  SELECT 'status_change_events' AS topic, partition, timestamp, event_time, date, hour FROM status_change
  UNION ALL SELECT 'page_view_events', partition, timestamp, event_time, date, hour FROM page_view
  UNION ALL SELECT 'auth_events', partition, timestamp, event_time, date, hour FROM auth
  UNION ALL SELECT 'listen_events', partition, timestamp, event_time, date, hour FROM listen"""

_PROFILE = "firstName, lastName, gender, city, state, zip, level, registration"

MORE_SQL = {
    "feed_freshness": f"""
        WITH a AS ({_ALL}),
        l AS (SELECT topic, partition, max(timestamp) AS la FROM a GROUP BY ALL),
        e AS (SELECT a.topic, a.partition, la, max(event_time) FILTER (WHERE event_time <= la) AS le
              FROM a JOIN l USING (topic, partition) GROUP BY ALL)
        SELECT topic, partition, la AS last_arrival, le AS last_event_time,
               CAST(floor(date_diff('microsecond', le, la) / 1e6) AS BIGINT) AS lag_seconds FROM e""",
    "arrival_lateness_hourly": f"""
        SELECT topic, date, hour,
               CASE WHEN d < 0 THEN 'early' WHEN d < 60 THEN 'under_1m' WHEN d < 3600 THEN 'under_1h'
                    WHEN d < 86400 THEN 'under_1d' ELSE 'later' END AS bucket, count(*) AS rows
        FROM (SELECT topic, date, hour, date_diff('microsecond', event_time, timestamp) / 1e6 AS d
              FROM ({_ALL}) WHERE event_time IS NOT NULL) GROUP BY ALL""",
    "page_transition_counts": """
        WITH d AS (SELECT DISTINCT * EXCLUDE (partition, "offset", timestamp) FROM page_view
                   WHERE sessionId IS NOT NULL AND event_time IS NOT NULL AND page IS NOT NULL),
        s AS (SELECT sessionId, page, lag(page) OVER (PARTITION BY sessionId
                ORDER BY itemInSession NULLS FIRST, event_time, ts NULLS FIRST) AS prev FROM d)
        SELECT prev AS from_page, page AS to_page, count(*) AS moves,
               count(DISTINCT sessionId) AS sessions FROM s WHERE prev IS NOT NULL GROUP BY ALL""",
    "inactivity_sessions": """
        WITH d AS (SELECT DISTINCT * EXCLUDE (partition, "offset", timestamp) FROM page_view
                   WHERE sessionId IS NOT NULL AND event_time IS NOT NULL AND userId IS NOT NULL),
        g AS (SELECT CAST(userId AS BIGINT) AS userId, event_time,
                     CASE WHEN lag(event_time) OVER w IS NULL
                            OR date_diff('second', lag(event_time) OVER w, event_time) > 1800
                          THEN 1 ELSE 0 END AS s
              FROM d WINDOW w AS (PARTITION BY userId ORDER BY event_time)),
        n AS (SELECT userId, event_time, sum(s) OVER (PARTITION BY userId ORDER BY event_time
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM g)
        SELECT userId, CAST(seq AS INTEGER) AS seq, min(event_time) AS session_start,
               max(event_time) AS session_end, count(*) AS events FROM n GROUP BY ALL""",
    "login_burst_detection": """
        WITH d AS (SELECT DISTINCT * EXCLUDE (partition, "offset", timestamp) FROM auth
                   WHERE success = false AND sessionId IS NOT NULL AND event_time IS NOT NULL),
        w AS (SELECT *, count(*) OVER (PARTITION BY sessionId ORDER BY epoch(event_time)
                RANGE BETWEEN CURRENT ROW AND 600 FOLLOWING) AS c FROM d)
        SELECT sessionId, max(userId) AS userId, min(event_time) AS first_failure,
               max(event_time) AS last_failure, count(*) AS failures, max(c) AS max_in_window
        FROM w GROUP BY sessionId HAVING max(c) >= 5""",
    "event_time_range_guard": """
        SELECT partition, "offset", ts, timestamp AS arrived, problem FROM (
          SELECT *, CASE WHEN ts IS NULL THEN 'missing'
                         WHEN ts < -62135596800000 OR ts > 253402300799999 THEN 'out_of_range'
                         WHEN event_time < TIMESTAMP '2000-01-01' THEN 'too_early'
                         WHEN event_time > timestamp + INTERVAL 1 HOUR THEN 'future' END AS problem
          FROM listen) WHERE problem IS NOT NULL""",
}

MORE_SQL["upgrade_funnel_daily"] = """
    WITH v AS (SELECT CAST(sessionId AS BIGINT) AS sessionId, min(event_time) AS first_view
               FROM page_view WHERE page = 'Upgrade' AND sessionId IS NOT NULL
               AND event_time IS NOT NULL GROUP BY 1),
    s AS (SELECT CAST(sessionId AS BIGINT) AS sessionId, event_time FROM status_change
          WHERE page = 'Submit Upgrade' AND sessionId IS NOT NULL AND event_time IS NOT NULL),
    c AS (SELECT v.sessionId, first_view,
                 coalesce(bool_or(s.event_time >= first_view), false) AS converted
          FROM v LEFT JOIN s ON v.sessionId = s.sessionId GROUP BY ALL)
    SELECT strftime(first_view, '%Y-%m-%d') AS date, count(*) AS sessions,
           count(*) FILTER (WHERE converted) AS converted,
           count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
    FROM c GROUP BY ALL"""

MORE_JOBS = {
    "upgrade_funnel_daily": reports.upgrade_funnel_daily,
    "feed_freshness": reports.feed_freshness,
    "arrival_lateness_hourly": reports.arrival_lateness_hourly,
    "page_transition_counts": reports.page_transition_counts,
    "inactivity_sessions": reports.inactivity_sessions,
    "login_burst_detection": reports.login_burst_detection,
    "event_time_range_guard": quality.event_time_range_guard,
}


@pytest.mark.parametrize("name", sorted(MORE_SQL))
def test_more_reports_match_reference(spark, data_root, con, name):
    assert_same(MORE_JOBS[name](spark, f"{data_root}/odd"), con.execute(MORE_SQL[name]).fetchdf())
