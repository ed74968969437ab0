"""The live ingests, with archived records in the broker's place."""

from eventlake.jobs.common import messages
from eventlake.jobs.streams import live_ingest_launch


def test_live_ingests(spark, small_tables):
    got = {r.topic: tuple(r)[1:] for r in live_ingest_launch(spark, small_tables).collect()}
    folders = {"status_change_events": "status_change_events", "page_view_events": "page_view_event",
               "auth_events": "auth_events", "listen_events": "listen_events"}
    assert got == {t: (60_000, folder, t, messages(spark, small_tables, t).count())
                   for t, folder in folders.items()}
