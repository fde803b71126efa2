"""The star schema and the file-based warehouse that stores it."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.errors import LiveWarehouseError, IncompleteBuildError
from blotter.operators.frames import literal_dataframe, empty_dataframe
from blotter.operators.joins import broadcast_if_small, anti_join_keys
from blotter.session import map_concurrently, run_concurrently
from blotter.sources import filesystem
from blotter.sources.exports import export_csv
from blotter.sources.inputs import read_input
from blotter.sources.keyed_log import KeyedLog
from blotter.sources.namespace import Namespace, conform_to_schema
from blotter.warehouse.dimensions import (
    AGE_GROUP,
    DIMENSIONS,
    REPORT_DIMENSIONS,
    Dimension,
    build_age_dimension,
)

FACT_TABLE = "fact_crime"
FULL_LOAD = "full"
BUILD_MARKERS = "_builds"
WITHDRAWN_TABLE = "ledger/withdrawn_facts"
WITHDRAWN_SCHEMA = schemas.columns(dr_no=schemas.BIGINT, load_id=schemas.TEXT)
# Lineage of a report's fact: its source and input row. Both are null for facts from the full build.
LOADED_REPORT_SCHEMA = schemas.columns(
    dr_no=schemas.BIGINT, source=schemas.TEXT, load_seq=schemas.BIGINT
)


@dataclass(frozen=True)
class Star:
    """The fact and dimension tables of a star schema, independent of storage."""

    fact: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    @classmethod
    def from_inputs(
        cls, spark: SparkSession, data_dir: str, prefix: str = "prior_"
    ) -> "Star":
        """Read a star schema from `<prefix>fact` and the six `<prefix>dim_*` tables in `data_dir`."""
        dimensions = {
            d: read_input(spark, data_dir, prefix + d.table, d.schema)
            for d in REPORT_DIMENSIONS
        }
        fact = read_input(spark, data_dir, f"{prefix}fact", schemas.FACT)
        return cls(fact, dimensions | {AGE_GROUP: build_age_dimension(spark)})

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by warehouse table name."""
        return {FACT_TABLE: self.fact} | {
            d.table: df for d, df in self.dimensions.items()
        }

    def table_sizes(self, count_column: str = "row_count") -> DataFrame:
        """Return the row count per `table_name`, computed eagerly so later loads don't affect it."""
        spark = self.fact.sparkSession
        tables = self.tables()
        counts = map_concurrently(spark, tables, lambda name: tables[name].count())
        schema = schemas.columns(
            table_name=schemas.TEXT, **{count_column: schemas.BIGINT}
        )
        return literal_dataframe(spark, list(counts.items()), schema)

    def view(self, *dimensions: Dimension) -> DataFrame:
        """Left-join the fact table to the given dimensions, or to all seven by default.

        Facts with a null or orphaned foreign key are kept, with nulls in that dimension's columns.
        """
        df = self.fact
        for dimension in dimensions or DIMENSIONS:
            hint = F.broadcast if dimension is AGE_GROUP else broadcast_if_small
            df = df.join(hint(self.dimensions[dimension]), dimension.key, "left")
        return df

    def export_csv(self, namespace: Namespace) -> "Star":
        """Create or replace one CSV directory per table, and return a `Star` that reads from them."""
        tables = self.tables()
        exported = map_concurrently(
            namespace.spark, tables, lambda t: export_csv(namespace, t, tables[t])
        )
        return Star(
            exported[FACT_TABLE], {d: exported[d.table] for d in self.dimensions}
        )


@dataclass(frozen=True)
class Warehouse:
    """The eight tables of the star schema, stored in a namespace.

    The fact table is partitioned by `load_id`, which separates the full build from incremental
    loads. Tables are overwritten only inside `rebuilding` and are otherwise append-only. A fact
    retracted by a stream is soft-deleted: it stays in its file and is recorded as withdrawn.
    """

    namespace: Namespace

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at `root`, or a new one in the shared scratch directory if `None`."""
        return cls(Namespace.at(spark, root))

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the tables."""
        return self.namespace.spark

    @property
    def audit(self) -> Namespace:
        """The namespace for data quality findings and quarantined rows."""
        return self.namespace.child("audit")

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read one dimension table."""
        return self.namespace.read(dimension.table, dimension.schema)

    def dimensions(self) -> dict[Dimension, DataFrame]:
        """Read all dimension tables."""
        return {dimension: self.dimension(dimension) for dimension in DIMENSIONS}

    def read(self) -> Star:
        """Read the current state of the star schema."""
        self.require_finished_build()
        return Star(self.facts(), self.dimensions())

    def facts(self, source: str | None = None) -> DataFrame:
        """Read the facts that have not been withdrawn, optionally filtered to one `source`."""
        schema = schemas.concat_schemas(
            schemas.FACT, schemas.columns(load_id=schemas.TEXT)
        )
        facts = self.namespace.read(FACT_TABLE, schema)
        if source:
            facts = facts.where(F.col("load_id").startswith(f"{source}."))
        if self.namespace.has(WITHDRAWN_TABLE):
            withdrawn = self.namespace.read(WITHDRAWN_TABLE, WITHDRAWN_SCHEMA)
            facts = anti_join_keys(facts, withdrawn, *WITHDRAWN_SCHEMA.names)
        return facts.drop("load_id")

    def ledger(self) -> KeyedLog:
        """Return the sorted log of loaded report numbers, which lets loads avoid a fact table scan.

        Batch 0 is the full build, and each incremental load adds one batch.
        """
        return KeyedLog(
            self.namespace,
            f"ledger/build-{self.last_build()}",
            "dr_no",
            LOADED_REPORT_SCHEMA,
        )

    def last_build(self) -> int:
        """Return the ID of the most recently started build, or 0. Keys are valid only within a build."""
        return filesystem.count_entries(
            self.spark, self.namespace.path(BUILD_MARKERS), "*.started"
        )

    def is_built(self) -> bool:
        """Return whether the most recently started build has finished."""
        return filesystem.exists(
            self.spark, self._marker(self.last_build(), "finished")
        )

    def require_finished_build(self) -> None:
        """Raise `IncompleteBuildError` if there is no build, or the latest is running or has failed."""
        if not self.is_built():
            raise IncompleteBuildError(f"no finished build in {self.namespace.root}")

    @contextmanager
    def rebuilding(self) -> Iterator[None]:
        """Reject reads and loads until the enclosed block has successfully replaced all tables.

        The eight writes are not one transaction, so foreign keys are invalid until all have finished.
        """
        build_id = self.last_build() + 1
        filesystem.create_marker(self.spark, self._marker(build_id, "started"))
        yield
        filesystem.create_marker(self.spark, self._marker(build_id, "finished"))

    def replace_dimensions(self, dimensions: Mapping[Dimension, DataFrame]) -> None:
        """Create or replace the given dimensions."""
        self._require_rebuild()
        map_concurrently(
            self.spark,
            dimensions,
            lambda d: self.namespace.write(
                d.table, conform_to_schema(dimensions[d], d.schema)
            ),
        )

    def replace_fact(self, facts: DataFrame) -> None:
        """Create or replace the fact table, including incremental loads. Expects one row per report."""
        self._write_full_load(facts)
        self._open_ledger(self.namespace.read(FACT_TABLE, schemas.FACT))

    def publish_load(self, facts: DataFrame, load_id: str) -> None:
        """Write an incremental load's partition, unless an earlier attempt completed it."""
        if not self.namespace.has(_partition(load_id)):
            self.namespace.write(
                _partition(load_id), conform_to_schema(facts, schemas.FACT)
            )

    def withdraw(self, fact_keys: DataFrame) -> None:
        """Soft-delete the facts with the given `dr_no` and `load_id`."""
        self.namespace.append(
            WITHDRAWN_TABLE, conform_to_schema(fact_keys, WITHDRAWN_SCHEMA)
        )

    def replace(self, star: Star) -> None:
        """Overwrite the warehouse with a copy of a star schema that is stored elsewhere."""
        with self.rebuilding():
            run_concurrently(
                self.spark,
                lambda: self._write_full_load(star.fact),
                lambda: self._open_ledger(star.fact.select("dr_no").distinct()),
                lambda: self.replace_dimensions(star.dimensions),
            )

    def reset(self) -> None:
        """Reset to an empty warehouse that is ready for loads, with only the age bands populated."""
        empty_dimensions = {
            dimension: empty_dataframe(self.spark, dimension.schema)
            for dimension in REPORT_DIMENSIONS
        }
        age_dimension = {AGE_GROUP: build_age_dimension(self.spark)}
        self.replace(
            Star(
                empty_dataframe(self.spark, schemas.FACT),
                empty_dimensions | age_dimension,
            )
        )

    def register_views(self, database: str) -> None:
        """Register the eight tables as SQL views in a catalog database."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", args=[database])
        self.require_finished_build()
        if not self.namespace.has(WITHDRAWN_TABLE):
            self.withdraw(empty_dataframe(self.spark, WITHDRAWN_SCHEMA))

        def format_table_ref(name: str) -> str:
            return f"parquet.{_quote_identifier(filesystem.qualify_path(self.spark, self.namespace.path(name)))}"

        for name, df in self.read().tables().items():
            query = f"SELECT {', '.join(df.columns)} FROM {format_table_ref(name)}"
            if name == FACT_TABLE:
                query += f" ANTI JOIN {format_table_ref(WITHDRAWN_TABLE)} USING (dr_no, load_id)"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {query}"
            )

    def _write_full_load(self, facts: DataFrame) -> None:
        self._require_rebuild()
        full_load = conform_to_schema(facts, schemas.FACT).withColumn(
            "load_id", F.lit(FULL_LOAD)
        )
        self.namespace.write(FACT_TABLE, full_load, ["load_id"])
        if not filesystem.exists(
            self.spark, self.namespace.path(_partition(FULL_LOAD))
        ):
            # Views need at least one file to infer the schema of an empty fact table.
            self.publish_load(empty_dataframe(self.spark, schemas.FACT), FULL_LOAD)

    def _open_ledger(self, facts: DataFrame) -> None:
        self.ledger().write(0, facts.select("dr_no").where("dr_no IS NOT NULL"))
        if self.namespace.has(WITHDRAWN_TABLE):
            self.namespace.write(
                WITHDRAWN_TABLE, empty_dataframe(self.spark, WITHDRAWN_SCHEMA)
            )

    def _require_rebuild(self) -> None:
        if self.is_built():
            root = self.namespace.root
            raise LiveWarehouseError(
                f"replacing single tables would break the keys in {root}"
            )

    def _marker(self, build_id: int, state: str) -> str:
        return self.namespace.path(f"{BUILD_MARKERS}/{build_id:06}.{state}")


def _partition(load_id: str) -> str:
    return f"{FACT_TABLE}/load_id={load_id}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
