"""The ingest run: normalise landed replies once, then feed every sink from the same rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators import responses as R
from creditlens.session import checkpoint_dir
from creditlens.sources import sinks

START, END = R.START, R.END


@dataclass(frozen=True)
class IngestTargets:
    """Where one run writes; a blank target skips that sink.  The history table is a folder
    (``table_path``) or a table of the session catalog (``table_name``)."""

    csv_path: str | None = None
    table_path: str | None = None
    raw_path: str | None = None
    table_format: str = "parquet"
    table_name: str | None = None


def _target(path: str | None) -> str | None:
    """A sink target, or None when it is missing or blank."""
    return path.strip() if path and path.strip() else None


def run_summary(rows: DataFrame) -> DataFrame:
    """Rows produced per run (instant text, space and period); a fallback row counts as one."""
    return rows.groupBy("ingested_at", "space_id", START, END).agg(F.count(F.lit(1)).alias("row_count"))


def run_ingest(responses: DataFrame, targets: IngestTargets, *, columns: list[R.EntityColumn] | None = None) -> DataFrame:
    """Normalise a batch of landed replies and write CSV, then the history table, then the raw
    archive, in that order; the first failure stops the run, so a failed CSV export leaves the
    table unwritten.  Invalid replies become fallback rows and never stop the run.

    The rows are computed once and persisted, so every sink (and the returned summary) sees
    exactly the same rows with the same run metadata; the summary is saved with
    ``checkpoint()`` before the rows are released.
    """
    csv_path, table_path, raw_path = (_target(t) for t in (targets.csv_path, targets.table_path, targets.raw_path))
    replies = R.distinct_responses(responses)
    cols = columns if columns is not None else R.discovered_schema(replies)
    rows = R.responses_to_rows(replies, cols, dedup=False).persist(StorageLevel.MEMORY_AND_DISK)
    if csv_path:
        sinks.export_csv(rows, csv_path)
    if table_path:
        sinks.append_table(rows, table_path, fmt=targets.table_format)
    if _target(targets.table_name):
        sinks.append_catalog_table(rows, targets.table_name.strip(), fmt=targets.table_format)
    if raw_path:
        sinks.archive_raw(replies, raw_path)
    checkpoint_dir(rows.sparkSession)
    summary = run_summary(rows).checkpoint(eager=True)
    rows.unpersist()
    return summary
