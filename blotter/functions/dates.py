"""Column expressions for report dates, times of day and monthly periods."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnLike, as_column

# Matches month/day/year up to the first space. Year 0000 is not a valid calendar year.
DATE_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}(?: |\z)"

SUNDAY, SATURDAY = 0, 6

# Inclusive range of (first year, last year).
YearRange = tuple[int, int]


def parse_date(text: ColumnLike) -> Column:
    """The date in text such as `03/07/2021 12:00:00 AM` or `3/7/2021`; null for anything else.

    The parts are rearranged and cast, which unlike `to_date` behaves the same under every ANSI
    and parser-policy setting.
    """
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    date = F.concat_ws("-", year, month, day).try_cast("date")
    return F.when(F.rlike(text, F.lit(DATE_PATTERN)), date)


def date_parts(date: ColumnLike) -> dict[str, Column]:
    """Return date parts keyed by column name, for `withColumns`. Weekdays start at Sunday = 0."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": F.dayofweek(date) - 1,
    }


def hour_of_day(hhmm: ColumnLike) -> Column:
    """Extract the hour from an HHMM integer; return null if the time is invalid."""
    time = as_column(hhmm)
    return F.when(time.between(0, 2359) & (time % 100 < 60), (time / 100).cast("int"))


def to_period(date: ColumnLike) -> Column:
    """Convert a date to a YYYYMM integer period."""
    return F.year(date) * 100 + F.month(date)


def period_year(period: ColumnLike) -> Column:
    """Extract the year from a YYYYMM period."""
    return (as_column(period) / 100).cast("int")


def period_month(period: ColumnLike) -> Column:
    """Extract the month (1 to 12) from a YYYYMM period."""
    return as_column(period) % 100


def month_number(period: ColumnLike) -> Column:
    """Convert a YYYYMM period to a month index that is consecutive across year boundaries."""
    return period_year(period) * 12 + period_month(period) - 1


def period_of_month_number(number: ColumnLike) -> Column:
    """Convert a month index back to a YYYYMM period (the inverse of `month_number`)."""
    month_index = as_column(number)
    return (month_index / 12).cast("int") * 100 + month_index % 12 + 1


def year_before(column: str, *partition_cols: str) -> Column:
    """Return the previous year's value per partition of a yearly summary, or null if missing."""
    return F.first(column).over(
        Window.partitionBy(*partition_cols).orderBy("year").rangeBetween(-1, -1)
    )
