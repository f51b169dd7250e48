"""Incremental ingest of landed replies with Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators import responses as R
from creditlens.session import state_on_disk
from creditlens.sources.files import read_landing_stream

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("space_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("service_period_start_ms", T.LongType()),
    T.StructField("service_period_end_ms", T.LongType()),
    T.StructField("payload", T.StringType()),
])


def read_response_stream(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replies landing as Parquet files under ``source``, with a fixed schema (no inference)."""
    return read_landing_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def start_ingest_stream(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                        columns=R.HISTORY_SCHEMA, available_now: bool = True,
                        max_files_per_trigger: int | None = None, dedup_horizon: str | None = None) -> StreamingQuery:
    """Normalise newly landed replies and append their rows to the history table at ``target``.

    A reply id is kept once across batches (streaming dedup state), the rows are produced by the
    same narrow expressions as the batch job, and the Parquet file sink commits each batch
    exactly once through its log, so a restart from ``checkpoint`` neither loses nor repeats rows.
    By default every reply id is remembered; ``dedup_horizon`` (e.g. ``"30 days"``) instead
    remembers ids only that long past the newest run instant seen, which bounds the state when
    repeated landings are known to arrive within that time.
    """
    replies = read_response_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    if dedup_horizon:
        replies = replies.withWatermark("ingested_at", dedup_horizon).dropDuplicatesWithinWatermark(["response_id"])
    else:
        replies = replies.dropDuplicates(["response_id"])
    rows = R.responses_to_rows(replies, columns, dedup=False)
    w = (rows.writeStream.outputMode("append").format("parquet").option("path", target)
         .option("checkpointLocation", checkpoint).queryName("reply_ingest"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return w.start()


def read_ingested_rows(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
