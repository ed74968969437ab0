"""What artists earn from the fees of the users who play them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A month's fee of one paying user, in cents.
FEE = 999
# Plays dated earlier come from broken clocks; nobody is charged for them.
FIRST_DAY = "2000-01-01"

# The same payouts in DuckDB, over the view ``listen_distinct`` of decoded listens.
ARTIST_PAYOUTS_SQL = f"""
WITH played AS (
    SELECT strftime(event_time, '%Y-%m') AS month, userId, artist, count(*) AS n FROM listen_distinct
    WHERE userId IS NOT NULL AND artist IS NOT NULL AND level = 'paid' AND event_time >= '{FIRST_DAY}'
    GROUP BY ALL),
shares AS (
    SELECT *, {FEE} * n // sum(n) OVER payer AS whole, {FEE} * n % sum(n) OVER payer AS lost
    FROM played WINDOW payer AS (PARTITION BY month, userId)),
ranked AS (
    SELECT *, {FEE} - sum(whole) OVER (PARTITION BY month, userId) AS spare,
           row_number() OVER (PARTITION BY month, userId ORDER BY lost DESC, artist) AS place FROM shares)
SELECT month, artist, sum(n)::BIGINT AS plays, count(*) AS payers,
       sum(whole + CASE WHEN place <= spare THEN 1 ELSE 0 END)::BIGINT AS cents
FROM ranked GROUP BY ALL
"""


def artist_payouts(listens: DataFrame, fee: int = FEE) -> DataFrame:
    """Per UTC month and artist: plays, payers and cents; a month's cents add up to its fees.

    ``listens`` are distinct plays. Every user with a paid play in a month pays ``fee``
    cents, shared by the user's plays of each artist. Shares are whole cents; those left
    over go one each to the artists whose shares lost the largest fractions.
    """
    paid = listens.where(F.col("userId").isNotNull() & F.col("artist").isNotNull()
                         & (F.col("level") == "paid") & (F.col("date") >= FIRST_DAY))
    played = paid.groupBy(F.substring("date", 1, 7).alias("month"), "userId", "artist") \
        .agg(F.count("*").alias("plays"))
    # A user has at most one row per artist here, however many plays.
    payer = Window.partitionBy("month", "userId")
    shares = played.withColumn("all", F.sum("plays").over(payer)).selectExpr(
        "*", f"{fee} * plays div all as whole", f"{fee} * plays % all as lost")
    place = F.row_number().over(payer.orderBy(F.desc("lost"), "artist"))
    extra = (place <= fee - F.sum("whole").over(payer)).cast("bigint")
    return shares.withColumn("cents", F.col("whole") + extra).groupBy("month", "artist").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("payers"), F.sum("cents").alias("cents"))
