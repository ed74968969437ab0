"""Batch report jobs over the four feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.feeds import AUTH, LISTEN, PAGE_VIEW, STATUS_CHANGE
from eventlake.jobs.common import RECORD_COLUMNS, all_bronze, bronze
from eventlake.plans import (activity, concurrency, cube, guests, listening, revenue, sessions, skips,
                             users)


def _listens(spark: SparkSession, tables: str) -> DataFrame:
    return bronze(spark, tables, LISTEN)


def _unique_listens(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct listen rows: what the deduplicated listen table holds."""
    return _listens(spark, tables).distinct()


def top_songs_daily(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most played songs of each event date (distinct listens)."""
    return listening.top_songs_daily(_unique_listens(spark, tables))


def approx_top_songs(spark: SparkSession, tables: str) -> DataFrame:
    """Heaviest-played songs over the whole span from a bounded frequent-items sketch."""
    return listening.approx_top_songs(_unique_listens(spark, tables))


def approx_distinct_songs(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct songs played per event date, estimated with an HLL sketch."""
    return listening.approx_distinct_songs(_unique_listens(spark, tables))


def top_artists_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """The five most played artists in each state."""
    return listening.top_artists_by_state(_unique_listens(spark, tables))


def listening_time_per_user_day(spark: SparkSession, tables: str) -> DataFrame:
    """Plays, seconds listened, distinct and paid plays per user and date."""
    return listening.listening_time_per_user_day(_unique_listens(spark, tables))


def song_play_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lifetime plays, listeners, seconds and first/last play per song."""
    return listening.song_play_counts(_unique_listens(spark, tables))


def paid_free_listen_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each date's plays and seconds split by subscription level."""
    return listening.paid_free_listen_share(_unique_listens(spark, tables))


def listen_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Plays and listeners by weekday and hour of day."""
    return listening.listen_heatmap(_unique_listens(spark, tables))


def geo_listen_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Plays, listeners and cities per one-degree latitude/longitude cell."""
    return listening.geo_listen_grid(_unique_listens(spark, tables))


def artist_duration_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th percentile track length per artist."""
    return listening.artist_duration_percentiles(_listens(spark, tables))


def hourly_feed_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows and distinct users per feed, date and hour."""
    return activity.hourly_feed_volume(all_bronze(spark, tables))


def daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active users per date, per feed and across all feeds."""
    return activity.daily_active_users(all_bronze(spark, tables))


def approx_daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct page-view users per date from an HLL sketch."""
    return activity.approx_daily_active_users(bronze(spark, tables, PAGE_VIEW))


def arrival_lateness_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Records per feed and event hour by how late they arrived."""
    return activity.arrival_lateness_hourly(all_bronze(spark, tables, RECORD_COLUMNS))


def arrival_delay_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 95th and 99th percentile arrival delay per feed and date."""
    return activity.arrival_delay_percentiles(all_bronze(spark, tables, RECORD_COLUMNS))


def feed_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Latest arrival, latest plausible event time and their lag per topic partition."""
    return activity.feed_freshness(all_bronze(spark, tables, RECORD_COLUMNS))


def auth_failure_rate_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Sign-in attempts, failures and failure rate per date and hour."""
    return activity.auth_failure_rate_hourly(bronze(spark, tables, AUTH))


def login_burst_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions with five or more failed sign-ins within ten minutes."""
    return activity.login_burst_detection(bronze(spark, tables, AUTH))


def error_page_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of page requests answered with an error status, per page and date."""
    return activity.error_page_rate(bronze(spark, tables, PAGE_VIEW))


def user_agent_share(spark: SparkSession, tables: str) -> DataFrame:
    """Views, users and guest views per raw user-agent string."""
    return activity.user_agent_share(bronze(spark, tables, PAGE_VIEW))


def listen_without_page_view(spark: SparkSession, tables: str) -> DataFrame:
    """Listens without a matching NextSong page view, and the reverse."""
    return activity.listen_without_page_view(_listens(spark, tables),
                                             bronze(spark, tables, PAGE_VIEW))


def level_change_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Upgrades, downgrades and cancellations per event date."""
    return activity.level_change_daily(bronze(spark, tables, STATUS_CHANGE))


def new_registrations_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Users by the registration date reported in their latest event."""
    return activity.new_registrations_daily(all_bronze(spark, tables))


def session_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row per producer session: user, start, end, pages, plays, seconds."""
    return sessions.session_summary(bronze(spark, tables, PAGE_VIEW), _listens(spark, tables))


def session_length_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Session duration percentiles per start date and level."""
    return sessions.session_length_percentiles(bronze(spark, tables, PAGE_VIEW),
                                               _listens(spark, tables))


def inactivity_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user sessions split by 30-minute inactivity gaps in page views."""
    return sessions.inactivity_sessions(bronze(spark, tables, PAGE_VIEW))


def page_transition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Moves from one page to the next within sessions."""
    return sessions.page_transition_counts(bronze(spark, tables, PAGE_VIEW))


def churned_users(spark: SparkSession, tables: str) -> DataFrame:
    """Users who cancelled, with their cancellation time, level and plays around it."""
    return users.churned_users(bronze(spark, tables, STATUS_CHANGE), _listens(spark, tables))


def weekly_retention_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Users active in each week after the week of their first listen."""
    return users.weekly_retention_cohorts(_listens(spark, tables))


def upgrade_funnel_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions that viewed Upgrade per date and the share that submitted an upgrade."""
    return activity.upgrade_funnel_daily(bronze(spark, tables, PAGE_VIEW),
                                         bronze(spark, tables, STATUS_CHANGE))


def peak_concurrent_plays(spark: SparkSession, tables: str) -> DataFrame:
    """Highest number of songs playing at the same moment in each hour."""
    return concurrency.peak_concurrent_plays(bronze(spark, tables, LISTEN))


def artist_payouts(spark: SparkSession, tables: str) -> DataFrame:
    """Paying users' monthly fees shared among the artists they played, exact to the cent."""
    return revenue.artist_payouts(_unique_listens(spark, tables))


def song_skip_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Share of plays that listeners cut short, per song."""
    return skips.song_skip_rates(_unique_listens(spark, tables))


def listening_report_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Listening totals for every choice of date, state, gender and level."""
    return cube.listening_report_cube(_unique_listens(spark, tables))


def guest_session_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Every session with its user, for guests the one known from the same device."""
    return guests.guest_session_matching(*(bronze(spark, tables, feed)
                                           for feed in (PAGE_VIEW, LISTEN, AUTH, STATUS_CHANGE)))
