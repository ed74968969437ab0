"""Ingest jobs hold every archived record, decoded as in a batch."""

import pytest
from pyspark.sql import functions as F

from eventlake.feeds import FEEDS, LISTEN, STATUS_CHANGE
from eventlake.jobs import streams, windows
from eventlake.jobs.common import bronze, messages


def same_rows(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


@pytest.mark.parametrize("job, feed", [(streams.listen_ingest, LISTEN),
                                       (streams.status_change_batch_ingest, STATUS_CHANGE)])
def test_ingested_rows(spark, small_tables, job, feed):
    assert same_rows(job(spark, small_tables), bronze(spark, small_tables, feed))


def test_all_feeds(spark, small_tables):
    got = {r.feed: r.rows for r in streams.ingest_all_feeds(spark, small_tables).collect()}
    assert got == {t: messages(spark, small_tables, t).count() for t in FEEDS}


def test_previews_are_printed_for_every_minute(spark, small_tables, capsys):
    records = messages(spark, small_tables, LISTEN.topic)
    shown = records.groupBy(F.date_trunc("minute", "timestamp").alias("batch_minute")) \
        .agg(F.least(F.count("*"), F.lit(2)).cast("int").alias("preview_rows"))
    assert same_rows(windows.batch_preview(spark, small_tables, rows=2), shown)
    printed = [x for x in capsys.readouterr().out.splitlines() if " | " in x and not x.startswith("ts |")]
    assert len(printed) == shown.agg(F.sum("preview_rows")).first()[0]
    assert all(len(cell) <= 20 for line in printed for cell in line.split(" | ")[:4])


def test_archive_in_a_folder(spark, small_tables, tmp_path):
    records = messages(spark, small_tables, LISTEN.topic)
    records.repartition(3).write.parquet(f"{tmp_path}/listen_messages.parquet")
    assert streams.listen_ingest(spark, str(tmp_path)).count() == records.count()
