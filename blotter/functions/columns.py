"""Small helpers for combining column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_null(*columns: ColumnLike) -> Column:
    """Return true where at least one of the columns is null."""
    return reduce(operator.or_, map(F.isnull, columns))


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive `select` or `withColumn` expression so later filters don't recompute it.

    Predicate pushdown copies every expression a filter references down to the scan. Spark never
    pushes such a filter through a generator, and this generator yields exactly one row.
    """
    return F.explode(F.array(expression))


def as_wide_decimal(count: ColumnLike) -> Column:
    """Cast a count to decimal(38,0) so products of counts don't overflow or lose precision."""
    return as_column(count).cast("decimal(38,0)")
