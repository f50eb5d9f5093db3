"""Streaming enrichment and alerts: deduplicate by record id, enrich, append.

Deduplication keeps the ids seen so far in the state store. Copies may come
any time later, so no watermark bounds that state; on a cluster the state
store provider should be RocksDB so the ids live on disk, not in the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.enrich import enrich
from tarmac.schemas import DERIVED_COLUMNS, STAT_COLUMNS

ENRICHED_COLUMNS = ["feed_id", "delivered_at", *STAT_COLUMNS, *DERIVED_COLUMNS]
ALERT_COLUMNS = ["feed_id", "delivered_at", "carrier", "airport", "year", "month", "avg_delay_per_flight"]


def enriched_records(stream: DataFrame) -> DataFrame:
    """Each record once, cleaned and enriched; records without flights dropped."""
    unique = stream.dropDuplicates(["feed_id"])
    return enrich(unique, stamp_time=False).select(*ENRICHED_COLUMNS)


def severe_alerts(stream: DataFrame) -> DataFrame:
    """One alert per record whose month is severely delayed."""
    return enriched_records(stream).where(F.col("delay_category") == "Severe").select(*ALERT_COLUMNS)


def append_to_files(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files with exactly-once commits."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)
