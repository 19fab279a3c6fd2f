"""The validation as a program: from input topics to output topics, restartable.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:<version> \\
        rulegate/streaming/program.py --broker broker:9092 --publish-to broker:9092 \\
        --checkpoint s3://bucket/checkpoints/validation --every "30 seconds"

Recorded feeds stand in for topics with ``--feeds`` (folders of record files), and files
for output topics with ``--messages`` (one folder per topic). ``--tables`` writes verdicts
and quarantined records as tables instead of messages. A restart with the same
``--checkpoint`` goes on where the program stopped, with its configuration.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rulegate import schemas as S
from rulegate.sources.records import kafka_stream, stream_feeds
from rulegate.streaming import jobs as J


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--broker", help="Kafka servers to read the input topics from")
    source.add_argument("--feeds", nargs="+", help="folders of recorded feed files to read instead")
    parser.add_argument("--topics", nargs="+", default=list(S.INPUT_TOPICS), help="input topics on the broker")
    sink = parser.add_mutually_exclusive_group(required=True)
    sink.add_argument("--publish-to", help="Kafka servers to write the output topics to")
    sink.add_argument("--messages", help="folder for the output topics as files")
    sink.add_argument("--tables", help="folder for verdict and quarantine tables")
    parser.add_argument("--checkpoint", required=True, help="folder that keeps progress and configuration")
    parser.add_argument("--defaults", help="Parquet table of default configuration (organization, closure_date, rules)")
    parser.add_argument("--hold-unconfigured", action="store_true", help="let events wait for configuration instead of rejecting them")
    parser.add_argument("--every", help='time between triggers, such as "30 seconds"; without it, read all there is and end')
    parser.add_argument("--records-per-trigger", type=int, help="at most this many records from the broker per trigger")
    parser.add_argument("--files-per-trigger", type=int, help="at most this many files of each feed per trigger")
    return parser


def start(spark: SparkSession, given: Sequence[str] | None = None) -> StreamingQuery:
    """Start the program with command-line arguments (those of the process by default)."""
    a = arguments().parse_args(given)
    if a.broker:
        raw = kafka_stream(spark, a.broker, a.topics, a.records_per_trigger)
    else:
        raw = stream_feeds(spark, [(folder, None) for folder in a.feeds], a.files_per_trigger)
    sink = J.tables_sink(a.tables) if a.tables else J.topics_sink(a.messages, a.publish_to)
    defaults = spark.read.schema(S.DEFAULT_CONFIG).parquet(a.defaults) if a.defaults else None
    trigger = {"processingTime": a.every} if a.every else None
    return J.start_validation(raw, sink, a.checkpoint, defaults, trigger, a.hold_unconfigured)


if __name__ == "__main__":
    start(SparkSession.builder.appName("rulegate-validation").getOrCreate()).awaitTermination()
