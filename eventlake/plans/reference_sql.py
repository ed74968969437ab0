"""DuckDB SQL stating what the record-level and listing reports return, used by
the tests as an independent check. Tables are registered as views under their
own names (``listen_messages``, ``lake_files`` ...)."""

_TOPICS = [
    ("status_change_events", "status_change_messages"),
    ("page_view_events", "page_view_messages"),
    ("auth_events", "auth_messages"),
    ("listen_events", "listen_messages"),
]


def _all_records(cols: str) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS topic, {cols} FROM {tbl}" for t, tbl in _TOPICS)


LAKE = "hdfs://lake-nn.example.internal:8020"

PAYLOAD_TEXT_SQL = "SELECT decode(value) AS json_str FROM page_view_messages"

TOPIC_SCAN_SQL = "SELECT key, topic, partition, \"offset\", timestamp FROM listen_messages"

TEXT_EXPORT_SQL = "SELECT decode(key) AS key, decode(value) AS value FROM listen_messages"

BINARY_EXPORT_SQL = "SELECT key, value FROM auth_messages"

PARTITION_RANGES_SQL = f"""
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, count(*) AS rows,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM ({_all_records('partition, "offset", key, timestamp')}) r
GROUP BY topic, partition
"""

KEY_SKEW_SQL = f"""
WITH r AS ({_all_records('key')}),
per AS (SELECT topic, key, count(*) AS rows FROM r GROUP BY topic, key),
tot AS (SELECT topic, sum(rows) AS total FROM per GROUP BY topic),
ranked AS (SELECT topic, key, rows,
                  row_number() OVER (PARTITION BY topic ORDER BY rows DESC, key) AS rank
           FROM per WHERE key IS NOT NULL)
SELECT ranked.topic, CAST(rank AS INTEGER) AS rank, decode(key) AS key, rows,
       rows / total AS share
FROM ranked JOIN tot USING (topic) WHERE rank <= 10
"""

OFFSET_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM ({_all_records('partition, "offset"')}) r),
l AS (SELECT topic, partition, "offset",
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

DUPLICATE_PAYLOADS_SQL = f"""
WITH p AS (SELECT DISTINCT topic, value, partition, "offset"
           FROM ({_all_records('value, partition, "offset"')}) r
           WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT topic, decode(value) AS payload, count(*) AS positions,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM p GROUP BY topic, value HAVING count(*) >= 2
"""

LAKE_INVENTORY_SQL = f"""
WITH k AS (
  SELECT '{LAKE}/bronze/events/' || split_part(substr(path, {len(LAKE + '/bronze/events/') + 1}), '/', 1)
         AS child, path
  FROM lake_files WHERE starts_with(path, '{LAKE}/bronze/events/'))
SELECT child AS path,
       CASE WHEN bool_or(path = child) THEN 'File' ELSE 'Directory' END AS entry_type
FROM k GROUP BY child
"""

SMALL_FILES_SQL = f"""
WITH b AS (
  SELECT substr(path, {len(LAKE + '/bronze/events/') + 1}) AS rel, length
  FROM lake_files WHERE starts_with(path, '{LAKE}/bronze/events/')),
p AS (
  SELECT regexp_extract(rel, '^([^/]+)/date=([^/]*)/hour=([^/]*)/(.*)$', 1) AS feed,
         regexp_extract(rel, '^([^/]+)/date=([^/]*)/hour=([^/]*)/(.*)$', 2) AS date,
         regexp_extract(rel, '^([^/]+)/date=([^/]*)/hour=([^/]*)/(.*)$', 3) AS hour,
         regexp_extract(rel, '^[^/]+/(.*)$', 1) AS after_feed,
         regexp_extract(rel, '[^/]*$') AS name, length
  FROM b WHERE regexp_matches(rel, '^([^/]+)/date=([^/]*)/hour=([^/]*)/(.*)$'))
SELECT feed, date, hour, count(*) AS files, sum(length) AS bytes,
       count(*) FILTER (WHERE length < 1048576) AS small_files,
       sum(length) / count(*) AS avg_bytes
FROM p
WHERE starts_with(name, 'part-') AND ends_with(name, '.parquet')
  AND NOT regexp_matches(after_feed, '(^|/)[_.]')
GROUP BY feed, date, hour
"""

STORAGE_USAGE_SQL = f"""
WITH s AS (
  SELECT string_split(substr(path, {len(LAKE + '/') + 1}), '/') AS segs, length
  FROM lake_files WHERE starts_with(path, '{LAKE}/')),
k AS (
  SELECT segs[1] AS area,
         CASE WHEN segs[1] IN ('bronze', 'checkpoints') AND len(segs) - 1 > 2 THEN segs[3]
              WHEN segs[1] = 'exports' AND len(segs) - 1 > 1 THEN segs[2] END AS dataset,
         CASE WHEN list_contains(segs[1:len(segs) - 1], '_temporary') THEN 'temporary'
              WHEN list_contains(segs[1:len(segs) - 1], '_spark_metadata') THEN 'sink_log'
              WHEN segs[1] = 'checkpoints' THEN 'checkpoint'
              WHEN ends_with(segs[len(segs)], '.parquet') OR ends_with(segs[len(segs)], '.csv')
                THEN 'data'
              ELSE 'other' END AS kind,
         length
  FROM s)
SELECT area, dataset, kind, count(*) AS files, sum(length) AS bytes
FROM k GROUP BY area, dataset, kind
"""

CHECKPOINT_PROGRESS_SQL = f"""
WITH c AS (
  SELECT regexp_extract(rel, '^([^/]+)/(offsets|commits)/([0-9]+)$', 1) AS topic,
         regexp_extract(rel, '^([^/]+)/(offsets|commits)/([0-9]+)$', 2) AS log,
         CAST(regexp_extract(rel, '^([^/]+)/(offsets|commits)/([0-9]+)$', 3) AS BIGINT) AS n,
         modification_time
  FROM (SELECT substr(path, {len(LAKE + '/checkpoints/bronze/') + 1}) AS rel, modification_time
        FROM lake_files WHERE starts_with(path, '{LAKE}/checkpoints/bronze/'))
  WHERE regexp_matches(rel, '^([^/]+)/(offsets|commits)/([0-9]+)$')),
a AS (
  SELECT topic, max(n) FILTER (WHERE log = 'offsets') AS last_planned,
         max(n) FILTER (WHERE log = 'commits') AS last_committed,
         arg_max(modification_time, n) FILTER (WHERE log = 'commits') AS last_commit_time
  FROM c GROUP BY topic)
SELECT topic, last_planned, last_committed,
       (last_planned > last_committed) OR last_committed IS NULL AS pending, last_commit_time
FROM a
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "listen_topic_export": TEXT_EXPORT_SQL,
    "binary_csv_export": BINARY_EXPORT_SQL,
    "partition_offset_ranges": PARTITION_RANGES_SQL,
    "key_skew_report": KEY_SKEW_SQL,
    "offset_gap_report": OFFSET_GAPS_SQL,
    "duplicate_payload_report": DUPLICATE_PAYLOADS_SQL,
    "lake_inventory": LAKE_INVENTORY_SQL,
    "small_file_report": SMALL_FILES_SQL,
    "storage_usage_by_feed": STORAGE_USAGE_SQL,
    "checkpoint_progress": CHECKPOINT_PROGRESS_SQL,
}
