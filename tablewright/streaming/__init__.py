"""Structured Streaming versions of the loads and the change feed.

Each job reads a folder of Parquet files as a stream and writes through ``foreachBatch`` into a
``SnapshotStore``.  A micro-batch is committed together with its batch id, so a batch that
Spark replays after a restart is recognised and skipped: every record takes effect once.
"""

from tablewright.streaming.jobs import (
    apply_feed_stream,
    daily_offer_figures_stream,
    ingest_tracks_stream,
    new_lows_stream,
)

__all__ = ["apply_feed_stream", "daily_offer_figures_stream", "ingest_tracks_stream", "new_lows_stream"]
