"""Graph and model jobs over the listen, page-view, auth and status feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.feeds import AUTH, LISTEN, PAGE_VIEW, STATUS_CHANGE
from eventlake.jobs.common import all_bronze, bronze
from eventlake.plans import graphs, models
from eventlake.session import work_root


def _listens(spark: SparkSession, tables: str) -> DataFrame:
    return bronze(spark, tables, LISTEN)


def song_co_listen_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """The 1000 song pairs played together in the most sessions."""
    return graphs.song_co_listen_pairs(_listens(spark, tables))


def artist_co_listen_components(spark: SparkSession, tables: str) -> DataFrame:
    """Artist communities linked by at least three shared sessions."""
    work_root(spark)  # iterations checkpoint into the session's folder
    return graphs.artist_components(_listens(spark, tables))


def song_transition_rank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of songs over within-session song-to-next-song moves."""
    work_root(spark)
    return graphs.song_transition_rank(_listens(spark, tables))


def churn_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Risk of cancelling soon per active user, learned from past cancellations."""
    return models.churn_prediction(_listens(spark, tables), bronze(spark, tables, PAGE_VIEW),
                                   bronze(spark, tables, AUTH), bronze(spark, tables, STATUS_CHANGE))


def song_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten recommended songs per user from implicit play counts (ALS)."""
    return models.song_recommendations(_listens(spark, tables).distinct())


def listener_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """KMeans listening profiles per user."""
    return models.listener_clustering(_listens(spark, tables).distinct(),
                                      bronze(spark, tables, PAGE_VIEW))


def volume_anomaly_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Feed hours whose volume departs from the usual weekday/hour level."""
    return models.volume_anomalies(all_bronze(spark, tables))
