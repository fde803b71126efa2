"""Test helpers for comparing results, inspecting query plans and simulating job failures."""

import io
import itertools
import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from blotter.sources.namespace import Namespace


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            parquet_path = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(parquet_path)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples with nulls last, optionally selecting only `columns`."""
    if columns:
        data = data.select(list(columns))
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def approx_rows(*rows: tuple) -> list:
    """Wrap expected rows so that floats are compared to six decimal places."""
    return [pytest.approx(row, abs=1e-6) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    # Strip the indented "Initial Plan" block that AQE prints after the plan and each subquery.
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n)*", "", plan.getvalue()
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the rows written by all shuffles that include `column`."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return count_in_subtree(execution.executedPlan())


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_write(table: str, *, after: bool = False, skip: int = 0) -> Iterator[None]:
    """Raise `Stop` on writes to tables prefixed with `table`, allowing the first `skip` of them."""
    write_counter = itertools.count()

    def inject_failure(write: Callable) -> Callable:
        def wrapper(namespace: Namespace, name: str, *args):
            if not name.startswith(table) or next(write_counter) < skip:
                return write(namespace, name, *args)
            if after:
                write(namespace, name, *args)
            raise Stop(name)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("write", "append"):
            patch.setattr(Namespace, method, inject_failure(getattr(Namespace, method)))
        yield


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (1,) if math.isnan(value) else (0, round(value, 7))
        return (2,) if value is None else (0, value)

    return [value_sort_key(value) for value in row]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or repr(
            left
        ) == repr(right)
    return left == right
