"""Compacted versions of live tables and the erasure of users; all listens are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventlake.feeds import LISTEN, STATUS_CHANGE
from eventlake.jobs import streams, windows
from eventlake.session import new_run_dir
from eventlake.sources import ENVELOPE, read_topic_files, stage_topic_files
from eventlake.streaming import versions
from eventlake.streaming.erasure import LiveTable, erase_users, superseded
from eventlake.streaming.pipelines import bronze_path, ingest
from eventlake.streaming.sinks import DRAIN

T0 = 1_772_323_200  # 2026-03-01 00:00 UTC
SCHEMA = LISTEN.bronze_schema


def records(spark, events, topic="listen_events", first=0):
    """Records of (event second or None, arrival second, other fields) after T0."""
    rows = [(None, json.dumps({"ts": None if at is None else (T0 + at) * 1000, **fields}).encode(), topic, 0,
             first + i, dt.datetime.fromtimestamp(T0 + seen, dt.timezone.utc), 0)
            for i, (at, seen, fields) in enumerate(events)]
    return spark.createDataFrame(rows, ENVELOPE)


class Table:
    def __init__(self, spark, name):
        self.spark, self.run = spark, new_run_dir(spark, name)
        self.path = bronze_path(f"{self.run}/bronze", LISTEN)
        self.versions = versions.versions_path(f"{self.run}/bronze", LISTEN.folder)

    def land(self, events, first=0):
        stage_topic_files(records(self.spark, events, first=first), f"{self.run}/in", 1)
        ingest(read_topic_files(self.spark, f"{self.run}/in"), LISTEN, f"{self.run}/bronze",
               f"{self.run}/checkpoints", DRAIN).awaitTermination()

    def users(self):
        return sorted(r[0] for r in versions.read_current(self.spark, SCHEMA, self.path, self.versions)
                      .select("userId").collect())

    def folders(self):
        return {(r["date"], r["hour"]): r["folder"] for r in versions.Version(self.spark, self.versions).hours.collect()}


def test_versions_of_a_live_table(spark, monkeypatch):
    t = Table(spark, "t-versions")
    t.land([(10, 11, {"userId": 1}), (3700, 3701, {"userId": 2}), (None, 5, {"userId": 3})])
    assert t.users() == [1, 2, 3]
    assert versions.compact(spark, SCHEMA, t.path, t.versions)
    assert not versions.compact(spark, SCHEMA, t.path, t.versions)
    before = t.folders()
    t.land([(20, 9000, {"userId": 4})], first=10)  # late for an hour that is compacted
    assert t.users() == [1, 2, 3, 4]

    with monkeypatch.context() as m:  # dies after the data were written
        m.setattr(versions, "publish", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            versions.compact(spark, SCHEMA, t.path, t.versions)
    assert t.folders() == before and t.users() == [1, 2, 3, 4]

    assert versions.compact(spark, SCHEMA, t.path, t.versions)
    after = t.folders()
    assert t.users() == [1, 2, 3, 4]
    assert {k for k in after if after[k] != before[k]} == {("2026-03-01", 0)}
    rows = versions.read_current(spark, SCHEMA, t.path, t.versions, with_files=True)
    assert rows.groupBy("date", "hour").agg(F.count_distinct("_file").alias("n")).where("n > 1").isEmpty()
    # A streaming reader of the table still gets every row once.
    (spark.readStream.schema(SCHEMA).parquet(t.path).writeStream.format("parquet").option("path", f"{t.run}/copy")
        .option("checkpointLocation", f"{t.run}/reader").trigger(**DRAIN).start().awaitTermination())
    assert sorted(r[0] for r in spark.read.parquet(f"{t.run}/copy").select("userId").collect()) == [1, 2, 3, 4]


def test_erased_users_leave_no_rows(spark):
    t = Table(spark, "t-erasure")
    t.land([(10, 11, {"userId": 1, "sessionId": 1}), (20, 21, {"userId": 2, "sessionId": 2}),
            (30, 31, {"sessionId": 1}), (40, 41, {"sessionId": 2}), (50, 51, {}),
            (60, 61, {"userId": 1, "sessionId": 3}), (70, 71, {"userId": 2, "sessionId": 3}),
            (80, 81, {"sessionId": 3}), (3700, 3701, {"userId": 2}), (3700, 3702, {"userId": 2})])
    versions.compact(spark, SCHEMA, t.path, t.versions)
    t.land([(90, 3800, {"userId": 1, "sessionId": 1})], first=20)
    before, table = t.folders(), LiveTable(LISTEN, t.path, t.versions)
    users = spark.createDataFrame([(1,), (1,), (None,)], "userId long")
    assert [tuple(r) for r in erase_users(spark, [table], users).collect()] == [
        ("listen_events", "2026-03-01", 7, 4)]
    rows = versions.read_current(spark, SCHEMA, t.path, t.versions)
    assert rows.count() == 7 and rows.where("userId = 1").isEmpty() and rows.where("sessionId = 1").isEmpty()
    after = t.folders()
    assert after["2026-03-01", 1] == before["2026-03-01", 1] and after["2026-03-01", 0] != before["2026-03-01", 0]
    # What is left once the superseded files are gone holds no erased row.
    old = tuple(p.removeprefix("file:").lstrip("/") for p in superseded(spark, table))
    files = spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{t.run}/bronze/*/*/*")
    kept = files.select("userId", F.col("_metadata.file_path").alias("f")).collect()
    left = [r["userId"] for r in kept if not r["f"].removeprefix("file:").lstrip("/").startswith(old)]
    assert left and 1 not in left
    again = erase_users(spark, [table], users).collect()
    assert [tuple(r) for r in again] == [("listen_events", "2026-03-01", 7, 0)] and t.folders() == after


def test_erasure_job_accounts_for_every_row(spark, small_tables):
    account = streams.user_data_erasure(spark, small_tables)
    rows = {(r["topic"], r["date"]): r["kept"] + r["erased"] for r in account.collect()}
    assert account.where("erased > 0").count() > 0
    for feed, table in ((LISTEN, "listen_messages"), (STATUS_CHANGE, "status_change_messages")):
        n = spark.read.parquet(f"{small_tables}/{table}.parquet").count()
        assert sum(v for (topic, _), v in rows.items() if topic == feed.topic) == n


def _archive(spark, path, **events):
    for topic, rows in events.items():
        records(spark, rows, topic=f"{topic}_events").write.parquet(f"{path}/{topic}_messages.parquet")


def test_late_rows_survive_rows_dated_ahead(spark, tmp_path):
    # Half are dated 59 minutes ahead, half arrive two minutes before they would be too late.
    four_days = 4 * 86400
    events = [(four_days + 60 * i + (59 * 60 if i % 2 else 120 - four_days), four_days + 60 * i,
               {"userId": i, "artist": "a"}) for i in range(240)]
    _archive(spark, tmp_path, listen=events)
    assert windows.hourly_active_users_stream(spark, str(tmp_path)).agg(F.sum("listens")).first()[0] == 240
    assert windows.artist_plays_sliding_stream(spark, str(tmp_path)).agg(F.sum("plays")).first()[0] == 4 * 240


def test_signins_meet_their_first_play(spark, tmp_path):
    day = 86400
    in_session = {"sessionId": 1, "success": True}
    auth = [(0, 1, in_session), (0, 2, in_session), (100, 101, {"sessionId": 1, "success": False}),
            (200, 3 * day, in_session), (300, 5 * day, in_session), (0, 9, {"success": True}),
            (0, 9, {"sessionId": 2, "success": True}), (900 * day, 10, {"sessionId": 3, "success": True})]
    plays = [(50, 51, {"sessionId": 1}), (40, 2 * day, {"sessionId": 1}), (3900, 3901, {"sessionId": 1}),
             (3601, 3602, {"sessionId": 2}), (900 * day + 5, 20, {"sessionId": 3}), (10, 6 * day, {"sessionId": 2}),
             *((i * 3600, i * 3600, {"sessionId": 9}) for i in range(24 * 9))]
    _archive(spark, tmp_path, auth=auth, listen=plays)
    got = windows.signin_to_play_stream(spark, str(tmp_path))
    assert sorted((r["sessionId"], r["d"], r["wait_seconds"]) for r in
                  got.withColumn("d", F.unix_seconds("signed_in_at") - T0).collect()) == [
        (1, 0, 40), (1, 200, None), (2, 0, None), (3, 900 * day, 5)]
