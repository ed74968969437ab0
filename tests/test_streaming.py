"""Streaming sinks: restart and idle rerun, lost-checkpoint guard, CSV round trip,
per-batch replays and start positions, on small hand-made topics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.feeds import LISTEN
from eventlake.session import new_run_dir
from eventlake.sources import read_messages, read_topic_files, stage_topic_files
from eventlake.streaming.pipelines import bronze_path, ingest, read_bronze
from eventlake.streaming.positions import after_start_positions, record_start_positions
from eventlake.streaming.sinks import (
    DRAIN,
    CheckpointMismatch,
    batch_writer,
    export_csv,
    guard_checkpoint,
    read_batches,
    read_export,
)

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def topic(spark, payloads, start=0):
    """Made-up listen records for these checks."""
    rows = [(None if k is None else k.encode(), None if v is None else v.encode(),
             "listen_events", 0, start + i, T0 + dt.timedelta(minutes=start + i), 0)
            for i, (k, v) in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int")


def listen(ts, item, song="Song"):
    return f'{{"ts":{ts},"sessionId":1,"itemInSession":{item},"artist":"A","song":"{song}"}}'


def test_restart_resumes_without_loss_or_repeat(spark):
    run = new_run_dir(spark, "t-restart")
    first = [("1", listen(1772323200000 + i * 1000, i)) for i in range(5)] + [("1", "nope")]
    stage_topic_files(topic(spark, first), f"{run}/in", 2)
    ingest(read_topic_files(spark, f"{run}/in"), LISTEN, f"{run}/b", f"{run}/c", DRAIN) \
        .awaitTermination()
    second = [("2", listen(1772323200000 - 7 * 86400000, 9))]  # a week late
    stage_topic_files(topic(spark, second, start=100), f"{run}/in", 1)
    for _ in range(2):
        ingest(read_topic_files(spark, f"{run}/in"), LISTEN, f"{run}/b", f"{run}/c", DRAIN) \
            .awaitTermination()
    table = read_bronze(spark, LISTEN, bronze_path(f"{run}/b", LISTEN))
    assert table.count() == 7
    assert table.filter(F.col("date").isNull()).count() == 1
    assert table.filter(F.col("date") == "2026-02-22").count() == 1


def test_new_checkpoint_on_used_sink_is_refused(spark):
    run = new_run_dir(spark, "t-guard")
    stage_topic_files(topic(spark, [("1", listen(1772323200000, 1))]), f"{run}/in", 1)
    ingest(read_topic_files(spark, f"{run}/in"), LISTEN, f"{run}/b", f"{run}/c1", DRAIN) \
        .awaitTermination()
    with pytest.raises(CheckpointMismatch):
        ingest(read_topic_files(spark, f"{run}/in"), LISTEN, f"{run}/b", f"{run}/c2", DRAIN)


@pytest.mark.parametrize("binary", [False, True])
def test_csv_export_round_trip(spark, binary):
    run = new_run_dir(spark, "t-csv")
    # Made-up awkward values: quotes, commas, newlines, outer spaces, empty and NULL.
    payloads = [(None, '{"a":"x, \\"y\\""}'), ("", " padded "), ("k", "line1\nline2"),
                ("k2", ""), ("k3", None), ("q", '"quoted"'), ("ü", "naïve, ok"),
                ("\\N", "\\\\N"), ("n", "a\\N")]
    src = topic(spark, payloads)
    stage_topic_files(src, f"{run}/in", 2)
    export_csv(read_topic_files(spark, f"{run}/in"), f"{run}/out", f"{run}/c", binary=binary,
               trigger=DRAIN).awaitTermination()
    back = read_export(spark, f"{run}/out", binary=binary).collect()
    if binary:
        want = [((None if k is None else k.encode()), (None if v is None else v.encode()))
                for k, v in payloads]
        got = [(None if r.key is None else bytes(r.key),
                None if r.value is None else bytes(r.value)) for r in back]
    else:
        want = payloads
        got = [(r.key, r.value) for r in back]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_replayed_batch_replaces_itself(spark):
    run = new_run_dir(spark, "t-replay")
    write = batch_writer(f"{run}/out")
    df = topic(spark, [("1", listen(1, 1)), ("1", listen(1, 1))])
    write(df, 0)
    write(df, 0)
    write(df.limit(1), 1)
    assert read_batches(spark, f"{run}/out", df.schema).count() == 3


def test_start_positions_are_kept(spark):
    run = new_run_dir(spark, "t-latest")
    stage_topic_files(topic(spark, [("1", "a"), ("1", "b")]), f"{run}/in", 1)
    record_start_positions(spark, f"{run}/in", f"{run}/pos")
    stage_topic_files(topic(spark, [("1", "c")], start=2), f"{run}/in", 1)
    record_start_positions(spark, f"{run}/in", f"{run}/pos")  # a restart keeps them
    kept = after_start_positions(read_messages(spark, f"{run}/in"), spark, f"{run}/pos")
    assert [r.offset for r in kept.collect()] == [2]


def test_all_feeds_rerun_adds_nothing_and_folder_is_configurable(spark):
    from eventlake.feeds import FEEDS, PAGE_VIEW
    from eventlake.streaming.pipelines import ingest_all

    run = new_run_dir(spark, "t-all")
    feeds = {f: f for f in FEEDS.values()}
    feeds[PAGE_VIEW] = PAGE_VIEW.with_folder("page_view_event")
    for topic_name, feed in FEEDS.items():
        rows = topic(spark, [("1", listen(1772323200000 + i, i)) for i in range(3)])
        stage_topic_files(rows.withColumn("topic", F.lit(topic_name)), f"{run}/in/{topic_name}", 1)

    def once():
        ingest_all({feeds[f]: read_topic_files(spark, f"{run}/in/{f.topic}")
                    for f in FEEDS.values()}, f"{run}/b", f"{run}/c", DRAIN)
        return {f.topic: read_bronze(spark, feeds[f], bronze_path(f"{run}/b", feeds[f])).count()
                for f in FEEDS.values()}

    assert once() == {t: 3 for t in FEEDS}
    assert once() == {t: 3 for t in FEEDS}  # same checkpoints: nothing added
    from eventlake.storage import list_names
    assert "page_view_event" in list_names(spark, f"{run}/b")


def test_each_hour_of_a_batch_is_one_file(spark):
    run = new_run_dir(spark, "t-hours")
    rows = [("1", listen(1772323200000 + i * 600_000, i)) for i in range(30)]  # five hours
    stage_topic_files(topic(spark, rows), f"{run}/in", 4)
    ingest(read_topic_files(spark, f"{run}/in"), LISTEN, f"{run}/b", f"{run}/c", DRAIN) \
        .awaitTermination()
    table = read_bronze(spark, LISTEN, bronze_path(f"{run}/b", LISTEN))
    per_hour = table.groupBy("date", "hour").agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files")).collect()
    assert len(per_hour) == 5 and all(r.files == 1 for r in per_hour)


def test_large_archives_land_in_more_files(spark, monkeypatch):
    from eventlake.sources import topics

    monkeypatch.setattr(topics, "FILE_RECORDS", 10)
    folder = new_run_dir(spark, "t-files")
    assert stage_topic_files(topic(spark, [("1", "x")] * 100), folder, 4) == 10
    sizes = spark.read.parquet(folder).groupBy(F.col("_metadata.file_path")).count().collect()
    assert sum(r["count"] for r in sizes) == 100 and max(r["count"] for r in sizes) <= 20


def test_inventory_of_a_written_table(spark):
    from eventlake.plans.lake import inventory
    from eventlake.sources import list_files

    run = new_run_dir(spark, "t-inventory")
    stage_topic_files(topic(spark, [("1", listen(1772323200000, 1))]), f"{run}/in", 1)
    ingest(read_topic_files(spark, f"{run}/in"), LISTEN, f"{run}/b", f"{run}/c", DRAIN) \
        .awaitTermination()
    root = f"{run}/b/{LISTEN.folder}"
    listing = list_files(spark, root)
    got = {r.path.split("/")[-1]: r.entry_type
           for r in inventory(listing, listing.first().path.split("/date=")[0]).collect()}
    assert got == {"date=2026-03-01": "Directory"}


def test_ingest_observes_rows_per_batch(spark):
    from eventlake.streaming.pipelines import batch_metrics

    run = new_run_dir(spark, "t-metrics")
    rows = [("1", listen(1772323200000 + i, i)) for i in range(7)] + [("1", "nope")]
    stage_topic_files(topic(spark, rows), f"{run}/in", 4)
    q = ingest(read_topic_files(spark, f"{run}/in", maxFilesPerTrigger="2"), LISTEN,
               f"{run}/b", f"{run}/c", DRAIN)
    q.awaitTermination()
    m = batch_metrics(q)
    assert sum(x["rows"] for x in m) == 8 and sum(x["untimed"] for x in m) == 1
    assert len(m) >= 2


def test_bronze_hour_completeness(spark, small_tables):
    from eventlake.feeds import MESSAGE_TABLES
    from eventlake.jobs.streams import bronze_hour_completeness

    out = bronze_hour_completeness(spark, small_tables)
    totals = out.groupBy("topic").agg(F.sum("expected").alias("e"), F.sum("missing").alias("m"),
                                      F.sum("extra").alias("x")).collect()
    for r in totals:
        n = spark.read.parquet(f"{small_tables}/{MESSAGE_TABLES[r.topic]}.parquet").count()
        assert (r.e, r.m, r.x) == (n, 0, 0), r


def test_kafka_reader_shape_or_missing_connector(spark):
    from eventlake.sources import ENVELOPE, read_topic

    try:
        df = read_topic(spark, "broker:9092", "listen_events", maxOffsetsPerTrigger="1000")
    except Exception as e:  # the connector package is not on the classpath
        assert "kafka" in str(e).lower()
        return
    assert df.isStreaming and df.columns == ENVELOPE.fieldNames()


def test_guard_accepts_a_crash_in_the_first_batch_only(spark, tmp_path):
    sink, checkpoint = tmp_path / "sink", tmp_path / "checkpoint"
    (sink / "_spark_metadata").mkdir(parents=True)
    (checkpoint / "offsets").mkdir(parents=True)
    (checkpoint / "offsets" / "0").write_text("planned")
    guard_checkpoint(spark, str(sink), str(checkpoint))  # planned, written, not committed
    guard_checkpoint(spark, str(tmp_path / "new"), str(tmp_path / "none"))
    # A folder that a batch job wrote has no sink log; its rows must not be hidden.
    spark.range(2).write.parquet(str(tmp_path / "batch"))
    with pytest.raises(CheckpointMismatch):
        guard_checkpoint(spark, str(tmp_path / "batch"), str(tmp_path / "none"))
