"""Models over bronze tables with Spark ML: churn risk, song recommendations,
listener profiles and ingestion volume alerts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from eventlake.functions import iso_weekday_of_date
from eventlake.plans.activity import hourly_feed_volume
from eventlake.plans.sessions import session_summary
from eventlake.plans.users import CANCELLATION
from eventlake.session import staged

CHURN_FEATURES = ["plays", "seconds", "sessions", "pages", "errors", "downgrades",
                  "auth_failures", "paid_share", "active_days"]


DAY = 86400


def churn_features(listens: DataFrame, page_views: DataFrame, auth: DataFrame, status_changes: DataFrame,
                   cutoffs: list[int], lookback: int = 7, horizon: int = 3) -> DataFrame:
    """What users did in the ``lookback`` days before each cutoff, and whether they cancelled soon after.

    ``cutoffs`` are in epoch seconds. A row per cutoff and user active before it, without
    those who had cancelled by then; ``label`` is 1 if the user cancelled in the ``horizon``
    days from the cutoff on. Nothing after a cutoff enters its features.
    """
    cancel = status_changes.filter((F.col("page") == CANCELLATION) & F.col("userId").isNotNull()) \
        .groupBy(F.col("userId").cast("bigint").alias("userId")) \
        .agg(F.min(F.unix_seconds("event_time")).alias("cancelled_at"))
    keys = ["userId", "cutoff"]

    def seen(df: DataFrame) -> DataFrame:
        t = F.unix_seconds("event_time")
        near = F.filter(F.array(*[F.lit(c).cast("bigint") for c in cutoffs]),
                        lambda c: (t < c) & (t >= c - lookback * DAY))
        return df.filter(F.col("userId").isNotNull()).withColumn("userId", F.col("userId").cast("bigint")) \
            .withColumn("cutoff", F.explode(near))

    play = seen(listens).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("duration"), F.lit(0.0)).alias("seconds"),
        F.count_distinct("sessionId").alias("sessions"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        F.count_distinct("date").alias("active_days"))
    page = seen(page_views).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
        F.count(F.when(F.col("page") == "Downgrade", 1)).alias("downgrades"))
    fails = seen(auth).groupBy(*keys).agg(F.count(F.when(~F.col("success"), 1)).alias("auth_failures"))
    users = play.join(page, keys, "full_outer").join(fails, keys, "full_outer").join(cancel, "userId", "left")
    soon = F.coalesce(F.col("cancelled_at") < F.col("cutoff") + horizon * DAY, F.lit(False))
    return users.where("cancelled_at is null or cancelled_at >= cutoff") \
        .withColumn("label", soon.cast("double")).drop("cancelled_at").fillna(0, subset=CHURN_FEATURES)


def churn_prediction(listens: DataFrame, page_views: DataFrame, auth: DataFrame, status_changes: DataFrame,
                     as_of: int | None = None, horizon: int = 3, snapshots: int = 3) -> DataFrame:
    """Each active user's risk of cancelling in the ``horizon`` days after ``as_of`` (epoch seconds).

    The regression learns from ``snapshots`` earlier cutoffs, ``horizon`` days apart, whose
    outcome is known. Users who have cancelled are not scored. ``as_of`` is the time that
    0.1 % of the page views exceed, unless given: a few are dated in the future.
    """
    if as_of is None:
        as_of = page_views.agg(F.percentile_approx(F.unix_seconds("event_time"), 0.999, 100_000)).first()[0]
    cutoffs = [as_of - k * horizon * DAY for k in range(snapshots + 1)]
    # Written once: the fit reads its examples many times.
    data = staged(churn_features(listens, page_views, auth, status_changes, cutoffs, horizon=horizon), "churn")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(data.where(F.col("cutoff") < as_of))
    return model.transform(data.where(F.col("cutoff") == as_of)).select(
        "userId", *CHURN_FEATURES, vector_to_array("probability")[1].alias("churn_risk"))


def _dense_ids(keys: DataFrame, key: str, out: str) -> DataFrame:
    """Number distinct keys 0..n-1 without moving them to one task or the driver.

    The numbers depend on the order in which a shuffle delivers the keys, so they are
    written once: fitting and reading a model then use the same ones.
    """
    distinct = keys.select(key).distinct()
    indexed = distinct.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1])))
    return staged(indexed.toDF(distinct.schema.add(out, IntegerType())), "ids")


def song_recommendations(listens: DataFrame, per_user: int = 10, rank: int = 16) -> DataFrame:
    """Top songs per user from implicit play counts with ALS matrix factorisation."""
    rows = listens.filter(F.col("userId").isNotNull() & F.col("artist").isNotNull()
                          & F.col("song").isNotNull())
    plays = rows.groupBy("userId", "artist", "song").agg(F.count(F.lit(1)).cast("float").alias("plays"))
    song_key = F.struct("artist", "song")
    users = _dense_ids(plays, "userId", "u")
    songs = _dense_ids(plays.select(song_key.alias("s")), "s", "i")
    data = plays.withColumn("s", song_key).join(users, "userId").join(songs, "s")
    als = ALS(userCol="u", itemCol="i", ratingCol="plays", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=7)
    model = als.fit(data)
    recs = model.recommendForAllUsers(per_user).select("u", F.posexplode("recommendations"))
    return (recs.join(users, "u").join(songs, recs["col.i"] == songs["i"])
            .select("userId", (F.col("pos") + 1).alias("rank"), F.col("s.artist").alias("artist"),
                    F.col("s.song").alias("song"), F.col("col.rating").alias("score")))


PROFILE_FEATURES = ["night_share", "morning_share", "afternoon_share", "evening_share",
                    "artist_variety", "avg_session_minutes", "paid_share"]


def listener_clustering(listens: DataFrame, page_views: DataFrame, k: int = 5) -> DataFrame:
    """KMeans listening profiles: time of day, artist mix, session length, level."""
    rows = listens.filter(F.col("userId").isNotNull() & F.col("event_time").isNotNull())
    part = F.floor(F.col("hour") / 6)
    per_user = rows.groupBy(F.col("userId").cast("bigint").alias("userId")).agg(
        *[F.avg((part == i).cast("double")).alias(n) for i, n in enumerate(PROFILE_FEATURES[:4])],
        (F.count_distinct("artist") / F.count(F.lit(1))).alias("artist_variety"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"))
    sessions = session_summary(page_views, listens).filter(F.col("userId").isNotNull()) \
        .groupBy("userId").agg(F.avg(
            (F.unix_seconds("end_time") - F.unix_seconds("start_time")) / 60.0)
            .alias("avg_session_minutes"))
    # Written once: scaling, clustering and the result each read all profiles.
    data = staged(per_user.join(sessions, "userId", "left").fillna(0.0, subset=PROFILE_FEATURES), "profiles")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=7, featuresCol="features", predictionCol="cluster"),
    ])
    return pipe.fit(data).transform(data).select("userId", "cluster", *PROFILE_FEATURES)


def volume_anomalies(by_topic: dict[str, DataFrame], threshold: float = 3.0) -> DataFrame:
    """Feed hours whose rows depart from the usual volume of that weekday and hour.

    Expected volume is the mean for the same topic, weekday and hour of day over
    the other weeks (the hour itself left out); hours more than ``threshold``
    standard deviations away (or with no comparable hours and zero spread) are
    flagged by their z-score.
    """
    vol = hourly_feed_volume(by_topic).filter(F.col("date").isNotNull())
    vol = vol.withColumn("weekday", iso_weekday_of_date("date"))
    w = Window.partitionBy("topic", "weekday", "hour")
    n = F.count(F.lit(1)).over(w)
    total = F.sum("rows").over(w)
    total_sq = F.sum(F.col("rows") * F.col("rows")).over(w)
    # Leave-one-out mean and spread of the comparable hours.
    others = n - 1
    mean = (total - F.col("rows")) / others
    var = (total_sq - F.col("rows") * F.col("rows")) / others - mean * mean
    scored = vol.select("topic", "date", "hour", "weekday", "rows",
                        F.when(others > 0, mean).alias("expected"),
                        F.when(others > 0, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("spread"))
    z = (F.col("rows") - F.col("expected")) / F.greatest(F.col("spread"), F.lit(1.0))
    return scored.withColumn("z", z).withColumn("anomaly", F.abs(F.col("z")) > threshold)
