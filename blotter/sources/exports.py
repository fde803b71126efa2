"""CSV exports for spreadsheets and dashboards that round-trip losslessly."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from blotter.sources.csv_dialect import WRITER_OPTIONS, reader_options
from blotter.sources.namespace import Namespace

# Excel's worksheet row limit, minus the header row.
ROWS_PER_FILE = 1_048_575


def export_csv(namespace: Namespace, name: str, df: DataFrame) -> DataFrame:
    """Create or overwrite a directory of worksheet-sized CSV files and read it back."""
    writer = namespace.replacing_writer(name, df).options(**WRITER_OPTIONS)
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        namespace.path(name), header=True
    )
    return read_csv_export(namespace, name, df.schema)


def read_csv_export(namespace: Namespace, name: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema, failing on malformed records or a header mismatch."""
    reader = namespace.spark.read.schema(schema).options(**reader_options())
    return reader.csv(
        namespace.path(name),
        header=True,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )
