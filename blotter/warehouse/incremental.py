"""Idempotent, append-only incremental loads.

Each step inserts only missing rows, and dimension members are written before the facts that
reference them, so an interrupted load is completed by rerunning it. Existing keys are looked up in
sorted files, so the cost of a load scales with the size of the delivery rather than the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.errors import IncompleteBuildError
from blotter.operators.dedupe import find_rows_to_insert, first_per_key
from blotter.operators.key_ranges import cluster_by_key, measure_key_distribution
from blotter.operators.members import filter_not_null
from blotter.schemas import BIGINT, TEXT
from blotter.session import map_concurrently, run_concurrently
from blotter.sources import filesystem
from blotter.sources.namespace import Namespace, conform_to_schema
from blotter.warehouse.dimensions import (
    REPORT_DIMENSIONS,
    Dimension,
    extract_members,
    build_new_members,
)
from blotter.warehouse.fact import (
    cluster_increment,
    build_fact_versions,
    select_first_versions,
)
from blotter.warehouse.star import Warehouse

DELIVERY_SOURCE = "delivery"
UNNUMBERED_TABLE = "reports_without_number"
LEDGER_SCHEMA = schemas.concat_schemas(
    schemas.FACT, schemas.columns(source=TEXT, load_seq=BIGINT, replaces_batch=BIGINT)
)


def load_delivery(
    delivery: DataFrame, warehouse: Warehouse, stream: str | None = None
) -> None:
    """Load a delivery's new dimension members and the first version of each new report.

    All batches of a named `stream` are treated as one delivery: a row with a lower `load_seq`
    replaces the fact that an earlier batch loaded with a higher one.

    Facts are written to the warehouse's ledger before they are published. If a load leaves any
    unpublished, the next load publishes them.
    """
    warehouse.require_finished_build()
    ledger = warehouse.ledger()
    batch_id = ledger.batches.finished_batches()
    if batch_id == 0:
        raise IncompleteBuildError(
            f"{warehouse.namespace.root} has no ledger; build or repair it"
        )
    if batch_id > 1:
        _publish_batch(warehouse, batch_id - 1)

    reports, history = run_concurrently(
        warehouse.spark,
        lambda: prepare_delivery(delivery, warehouse),
        lambda: ledger.search(batch_id, delivery),
    )
    latest_entry = F.max(F.struct("batch_id", "source", "load_seq")).alias("held")
    supersedes_existing = (F.col("held.source") == F.lit(stream)) & F.expr(
        "load_seq < held.load_seq"
    )
    accepted_facts = (
        select_first_versions(build_fact_versions(reports, warehouse.dimensions()))
        .join(history.groupBy("dr_no").agg(latest_entry), "dr_no", "left")
        .where(F.isnull("held") | supersedes_existing)
        .withColumn("source", F.lit(stream or DELIVERY_SOURCE))
        .withColumn("replaces_batch", F.col("held.batch_id"))
    )
    ledger.write(batch_id, conform_to_schema(accepted_facts, LEDGER_SCHEMA))
    _publish_batch(warehouse, batch_id)


def prepare_delivery(delivery: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine rows without `dr_no`, and return the rest after adding their new dimension members."""
    reports = delivery.where("dr_no IS NOT NULL")
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_unnumbered(delivery, warehouse.audit),
        lambda: extend_dimensions(reports, warehouse),
    )
    return reports


def extend_dimensions(
    reports: DataFrame,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = REPORT_DIMENSIONS,
) -> None:
    """Append missing members to each dimension, with surrogate keys above the current maximum."""

    def append_new_members(dimension: Dimension) -> None:
        existing = warehouse.dimension(dimension)
        new_members = build_new_members(
            dimension, existing, extract_members(dimension, reports)
        )
        if not new_members.isEmpty():
            warehouse.namespace.append(dimension.table, new_members)

    map_concurrently(warehouse.spark, dimensions, append_new_members)


def insert_if_absent(
    namespace: Namespace, table: str, incoming: DataFrame, key: str
) -> None:
    """Insert the incoming row with the lowest `load_seq` for each non-null key not yet in the table."""
    valid_rows = filter_not_null(incoming, key)
    distribution = measure_key_distribution(valid_rows, key)
    if filesystem.exists(namespace.spark, namespace.path(table)):
        existing = namespace.read(table, incoming.schema)
        new_rows = find_rows_to_insert(
            existing, valid_rows, key, ["load_seq"], delivered=distribution.rows
        )
    else:
        new_rows = first_per_key(valid_rows, [key], ["load_seq"], spread=distribution)
    namespace.append(table, cluster_by_key(new_rows, key, spread=distribution))


def quarantine_unnumbered(delivery: DataFrame, namespace: Namespace) -> None:
    """Quarantine rows without `dr_no`, deduplicating redelivered rows by `load_seq`."""
    unnumbered = delivery.where("dr_no IS NULL")
    if not unnumbered.isEmpty():
        insert_if_absent(namespace, UNNUMBERED_TABLE, unnumbered, "load_seq")


def _publish_batch(warehouse: Warehouse, batch_id: int) -> None:
    """Publish a ledger batch to the fact table.

    New facts are written before superseded ones are withdrawn, so a failure never hides a report.
    """
    batches = warehouse.ledger().batches
    marker = f"{batches.path(batch_id)}/_PUBLISHED"
    if filesystem.exists(warehouse.spark, marker):
        return
    batch = batches.read(batch_id, LEDGER_SCHEMA)
    source, row_count, replacement_count = batch.selectExpr(
        "max(source)", "count(*)", "count(replaces_batch)"
    ).first()
    if row_count:
        warehouse.publish_load(
            cluster_increment(batch, row_count), f"{source}.{batch_id}"
        )
    if replacement_count:
        superseded = batch.selectExpr(
            "dr_no", "source || '.' || replaces_batch AS load_id"
        )
        warehouse.withdraw(superseded.dropna())
    filesystem.create_marker(warehouse.spark, marker)
