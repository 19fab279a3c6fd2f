"""Readers for the raw broker feeds, the typed changelogs and the defaults."""

from rulegate.sources.records import (
    read_feed,
    read_feeds,
    stream_feed,
    stream_feeds,
    kafka_stream,
)
from rulegate.sources.tables import Tables

__all__ = ["read_feed", "read_feeds", "stream_feed", "stream_feeds", "kafka_stream", "Tables"]
