"""Start the live ingests: four topics from the broker into bronze, a batch each minute.

    python -m eventlake.live BROKER BRONZE CHECKPOINTS

Runs until stopped. If one feed fails, the others are stopped and its error ends the
program. The same command resumes from the checkpoints.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.feeds import AUTH, LISTEN, PAGE_VIEW, STATUS_CHANGE
from eventlake.sources import read_topic
from eventlake.streaming.pipelines import run_together, start_all
from eventlake.streaming.sinks import ONE_MINUTE

# The lake's page-view folder is named in the singular.
LIVE_FEEDS = (STATUS_CHANGE, PAGE_VIEW.with_folder("page_view_event"), AUTH, LISTEN)


def start(read: Callable[[str], DataFrame], bronze: str, checkpoints: str) -> list[StreamingQuery]:
    """Start all feeds; ``read`` gives the stream of a topic's records."""
    return start_all({feed: read(feed.topic) for feed in LIVE_FEEDS}, bronze, checkpoints, ONE_MINUTE)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m eventlake.live", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("broker", help="host:port of the broker")
    parser.add_argument("bronze", help="root folder of the bronze tables")
    parser.add_argument("checkpoints", help="root folder of the checkpoints")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("eventlake-live").getOrCreate()
    run_together(start(lambda topic: read_topic(spark, args.broker, topic), args.bronze,
                       args.checkpoints))


if __name__ == "__main__":
    main()
