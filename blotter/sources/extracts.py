"""Parse CSV extracts into typed reports and quarantine invalid lines with a rejection reason.

Spark's CSV reader silently repairs broken quoting, accepts numbers such as `1e3` and drops empty
lines. Each line is therefore validated first, and only valid lines are parsed. Every line is
classified as a header, a report or a rejected line.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from blotter import schemas
from blotter.functions.columns import with_pushdown_barrier
from blotter.operators.joins import repartition_if_small
from blotter.operators.numbering import number_rows_by_chunk, checkpoint_row_order
from blotter.schemas import BIGINT, DOUBLE, INT, REPORT
from blotter.session import run_concurrently
from blotter.sources.csv_dialect import reader_options
from blotter.sources.namespace import Namespace, conform_to_schema

RAW_TABLE = "raw_incidents"
QUARANTINE_TABLE = "rejected_lines"

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
EMPTY_FIELDS = ("", '""')

# Accepted numeric formats, and length-limited variants that cannot overflow their type.
NUMBER_PATTERNS = {INT: r"-?\d++", BIGINT: r"-?\d++", DOUBLE: r"-?\d++(?:\.\d++)?"}
SHORT_NUMBER_PATTERNS = {
    INT: r"-?\d{1,9}+",
    BIGINT: r"-?\d{1,18}+",
    DOUBLE: r"-?\d{1,18}+(?:\.\d++)?",
}


def parse_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate extract lines and return the parsed reports and the rejected lines.

    Each report includes its `file_name`, and its `line_id` as `load_seq`. Empty fields become null,
    except for quoted empty fields in string columns, which become empty strings.

    Rejected lines are returned unchanged with the first matching `reason`: `quoting`, `field_count`,
    `no_dr_no` or `bad_number`. For `bad_number`, `bad_column` names the first numeric column whose
    value is malformed or overflows its type.
    """
    validated_df = _with_rejection_reason(lines_df.where("line_no <> 1"))
    report_struct = F.from_csv(_parser_input(), REPORT.simpleString(), reader_options())
    parsed_df = validated_df.where("reason IS NULL").withColumn("report", report_struct)
    reports_df = parsed_df.selectExpr("line_id AS load_seq", "report.*", "file_name")
    return reports_df, validated_df.where("reason IS NOT NULL")


def load_extract(
    lines_df: DataFrame, namespace: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Parse extract lines, overwrite the raw and quarantine tables, and read both back."""
    reports_df, rejected_df = parse_lines(repartition_if_small(lines_df, "line_id"))
    raw_df, quarantine_df = run_concurrently(
        namespace.spark,
        lambda: namespace.write(RAW_TABLE, reports_df),
        lambda: namespace.write(QUARANTINE_TABLE, rejected_df),
    )
    return raw_df, quarantine_df


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as extract lines, numbered in file path order."""
    return number_lines(with_file_position(spark.read.text(path)))


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add the source file and split offset to each line of a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "value AS line",
    )


def number_lines(lines_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Number the lines from `with_file_position`, keeping large files split across tasks."""
    counters = {"line_id": [], "line_no": ["file_path"]}
    numbered_df = number_rows_by_chunk(
        checkpoint_row_order(lines_df), ["file_path", "file_block_start"], counters
    )
    offset_df = numbered_df.withColumn("line_id", F.col("line_id") + (first_id - 1))
    return conform_to_schema(offset_df, schemas.EXTRACT_LINES)


def _with_rejection_reason(lines_df: DataFrame) -> DataFrame:
    """Add the `reason` and `bad_column` columns, both null for valid lines."""
    fields = F.col("fields")
    number_checks = [
        F.when(_is_invalid_number(F.get(fields, index), column.dataType), column.name)
        for index, column in enumerate(REPORT)
        if column.dataType in NUMBER_PATTERNS
    ]
    reason = (
        F.when(F.array_join(fields, ",") != F.col("line"), "quoting")
        .when(F.array_size(fields) != len(REPORT), "field_count")
        .when(F.get(fields, 0).isin(*EMPTY_FIELDS), "no_dr_no")
        .when(F.isnotnull("first_bad_number"), "bad_number")
    )
    # Lines that pass fast validation are not split. Their `fields` is null, so no reason matches.
    return (
        lines_df.select(*schemas.EXTRACT_LINES.names)
        .withColumn(
            "fields",
            with_pushdown_barrier(F.when(~_passes_fast_validation(), _split_fields())),
        )
        .withColumn(
            "first_bad_number", F.when(fields.isNotNull(), F.coalesce(*number_checks))
        )
        .withColumn("reason", reason)
        .withColumn(
            "bad_column", F.expr("IF(reason = 'bad_number', first_bad_number, NULL)")
        )
        .drop("fields", "first_bad_number")
    )


def _passes_fast_validation() -> Column:
    """Match one regex that accepts nearly all valid lines and no invalid ones, so few need full validation."""
    report_number_field, *other_fields = REPORT
    patterns = [SHORT_NUMBER_PATTERNS[report_number_field.dataType]]
    patterns += [
        f"(?:{SHORT_NUMBER_PATTERNS.get(field.dataType, FIELD_PATTERN)})?+"
        for field in other_fields
    ]
    return F.col("line").rlike("^" + ",".join(patterns) + r"\z")


def _split_fields() -> Column:
    """Split a line into fields, preserving quotes and stopping at the first quoting error."""
    return F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),")
    )


def _is_invalid_number(field: Column, data_type: DataType) -> Column:
    value = F.btrim(field, F.lit('"')).try_cast(data_type)
    overflows = (
        value.isin(math.inf, -math.inf) if data_type == DOUBLE else value.isNull()
    )
    is_malformed = ~field.rlike(rf'^("?){NUMBER_PATTERNS[data_type]}\1\z')
    return ~field.isin(*EMPTY_FIELDS) & (is_malformed | overflows)


def _parser_input() -> Column:
    """Return the line, quoting its fields if it contains a character that would end parsing early."""
    line = F.col("line")
    quoted_fields = F.transform(
        _split_fields(), lambda field: F.regexp_replace(field, r'(?s)^[^"].*', '"$0"')
    )
    needs_quoting = line.contains("\n") | line.contains("\uffff")
    return F.when(needs_quoting, F.array_join(quoted_fields, ",")).otherwise(line)
