"""Completing listens with the fields of the page views that they mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["sessionId", "itemInSession", "ts"]
FILLED = ["page", "method", "status"]


def fill_from_page_views(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Every listen once, with missing page, method and status from its 'NextSong' page view.

    If several page views match, each field takes its largest value among them.
    """
    views = page_views.where("page = 'NextSong'").groupBy(*KEY).agg(
        *(F.max(c).alias(f"_{c}") for c in FILLED)).withColumn("sessionId", F.col("sessionId").cast("long"))
    return listens.join(views, KEY, "left").select(
        *(F.coalesce(c, f"_{c}").alias(c) if c in FILLED else c for c in listens.columns))
