"""Model jobs: the anomaly score against a brute-force pandas version, and the
structure of recommendations and clusters, and churn risk of users like those who left."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from eventlake.feeds import LISTEN
from eventlake.jobs import models
from eventlake.jobs.common import all_bronze, bronze
from eventlake.plans import models as plans


def test_volume_anomalies_match_pandas(spark, tables):
    got = models.volume_anomaly_detection(spark, tables).toPandas()
    rows = []
    for topic, df in all_bronze(spark, tables).items():
        rows.append(df.filter(F.col("date").isNotNull()).groupBy("date", "hour")
                    .agg(F.count(F.lit(1)).alias("rows")).toPandas().assign(topic=topic))
    vol = pd.concat(rows)
    vol["weekday"] = [dt.date.fromisoformat(d).isoweekday() for d in vol["date"]]
    for key, g in vol.groupby(["topic", "weekday", "hour"]):
        for _, r in g.iterrows():
            others = g[(g["date"] != r["date"])]["rows"].astype(float)
            m = got[(got.topic == r.topic) & (got.date == r.date) & (got.hour == r.hour)].iloc[0]
            if len(others) == 0:
                assert m.expected is None or np.isnan(m.expected)
                continue
            mean, spread = others.mean(), others.std(ddof=0)
            z = (r["rows"] - mean) / max(spread, 1.0)
            assert abs(m.expected - mean) < 1e-6 and abs(m.z - z) < 1e-6
            assert bool(m.anomaly) == (abs(z) > 3.0)


def test_recommendations_shape(spark, tables):
    recs = models.song_recommendations(spark, tables).toPandas()
    listens = bronze(spark, tables, LISTEN).filter(
        F.col("userId").isNotNull() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    users = {r[0] for r in listens.select("userId").distinct().collect()}
    songs = {(r[0], r[1]) for r in listens.select("artist", "song").distinct().collect()}
    assert set(recs.userId) == users
    for _, g in recs.groupby("userId"):
        assert list(g.sort_values("rank")["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        assert list(g.sort_values("rank")["score"]) == sorted(g["score"], reverse=True)
    assert all((a, s) in songs for a, s in zip(recs.artist, recs.song))


def test_clusters_cover_each_user_once(spark, tables):
    out = models.listener_clustering(spark, tables).toPandas()
    assert out.userId.is_unique and out.cluster.between(0, 4).all()
    assert out.cluster.nunique() > 1


def test_clusters_are_read_from_written_profiles(spark, small_tables):
    out = models.listener_clustering(spark, small_tables)
    # The listens are not shuffled again for each pass over the profiles.
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()


def test_churn_risk_of_users_not_seen_to_cancel(spark):
    # Made-up users: the first 40 cancelled after two days of errors, the next 10 have such
    # days now, and the others never have them.
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    plays, views, changes = [], [], []
    for u in range(100):
        end = 4 + u % 10 if u < 40 else 15
        for day in range(end):
            t = start + dt.timedelta(days=day, minutes=u)
            plays.append((u, t, u * 100 + day, 200.0, "paid", str(t.date())))
            views.append((u, t, "NextSong", 404 if u < 50 and day >= end - 2 else 200))
        if u < 40:
            changes.append((u, start + dt.timedelta(days=end), "Cancellation Confirmation"))
    got = plans.churn_prediction(
        spark.createDataFrame(plays, "userId long, event_time timestamp, sessionId long, duration double, "
                                     "level string, date string"),
        spark.createDataFrame(views, "userId int, event_time timestamp, page string, status int"),
        spark.createDataFrame([], "userId int, event_time timestamp, success boolean"),
        spark.createDataFrame(changes, "userId int, event_time timestamp, page string"),
        as_of=int((start + dt.timedelta(days=15)).timestamp())).toPandas().set_index("userId").churn_risk
    assert sorted(got.index) == list(range(40, 100)) and got.between(0, 1).all()
    assert got.loc[:49].min() > 2 * got.loc[50:].max()


def test_churn_job_scores_active_users_once(spark, tables):
    out = models.churn_prediction(spark, tables).toPandas()
    assert len(out) and out.userId.is_unique and out.churn_risk.between(0, 1).all()
