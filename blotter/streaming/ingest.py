"""Exactly-once streaming ingestion of CSV extracts into the raw table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.frames import union_all
from blotter.schemas import BIGINT, TEXT, columns
from blotter.session import run_concurrently
from blotter.sources import extracts
from blotter.sources.batches import BatchTable
from blotter.sources.namespace import Namespace
from blotter.streaming.runtime import create_file_stream_reader, start_job

AUDIT_TABLE = "file_audit"
FILE_AUDIT_SCHEMA = columns(
    file_name=TEXT, line_count=BIGINT, accepted=BIGINT, rejected=BIGINT
)

# Each batch gets its own line ID range, so load_seq increases across batches.
LINE_IDS_PER_BATCH = 10**12


def start_file_ingest(
    input_dir: str, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Start a query that ingests CSV files as they arrive in `input_dir`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = extracts.number_lines(
            batch_df, first_id=batch_id * LINE_IDS_PER_BATCH + 1
        )
        _ingest_lines(namespace, lines, batch_id)

    stream_df = extracts.with_file_position(
        create_file_stream_reader(namespace.spark).text(input_dir)
    )
    return start_job(stream_df, namespace, process_batch, every=every)


def start_line_ingest(
    lines: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Start a query that ingests a stream of already numbered extract lines."""
    return start_job(lines, namespace, partial(_ingest_lines, namespace), every=every)


def file_audit(namespace: Namespace) -> DataFrame:
    """Return the total, accepted and rejected line counts for each ingested file."""
    return _sum_counts_by_file(
        BatchTable(namespace, AUDIT_TABLE).finished(FILE_AUDIT_SCHEMA)
    )


def _ingest_lines(namespace: Namespace, lines: DataFrame, batch_id: int) -> None:
    def write_batch(table_name: str, df: DataFrame) -> DataFrame:
        return BatchTable(namespace, table_name).write(batch_id, df)

    reports_df, invalid_lines_df = extracts.parse_lines(lines)
    accepted_df, rejected_df = run_concurrently(
        namespace.spark,
        lambda: write_batch(extracts.RAW_TABLE, reports_df),
        lambda: write_batch(extracts.QUARANTINE_TABLE, invalid_lines_df),
    )
    dfs_by_counter = {
        "line_count": lines,
        "accepted": accepted_df,
        "rejected": rejected_df,
    }
    indicator_dfs = [
        df.selectExpr("file_name", f"1 AS {name}")
        for name, df in dfs_by_counter.items()
    ]
    write_batch(AUDIT_TABLE, _sum_counts_by_file(union_all(indicator_dfs)))


def _sum_counts_by_file(counts_df: DataFrame) -> DataFrame:
    file_name_col, *counter_cols = FILE_AUDIT_SCHEMA.names
    return counts_df.groupBy(file_name_col).agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in counter_cols)
    )
