import math
from datetime import date

import pytest

from blotter.functions import ages, codes, dates, places, statistics
from tests.builders import make_df
from tests.support import collect_sorted_tuples


def apply_column_function(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_sorted_tuples(df.withColumn("result", function("value"))))


@pytest.mark.parametrize("ansi, policy", [("true", "EXCEPTION"), ("false", "LEGACY")])
def test_parse_date_accepts_only_valid_month_day_year_dates(
    spark, settings, ansi, policy
):
    settings(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.legacy.timeParserPolicy": policy}
    )
    valid = {
        "03/07/2021 12:00:00 AM": date(2021, 3, 7),
        "3/7/2021": date(2021, 3, 7),
        "2/29/2024 then 1/1/2020": date(2024, 2, 29),
        "1/1/0001": date(1, 1, 1),
    }
    invalid = [None, "", " 3/7/2021", "2/29/2021", "13/1/2021", "3/7/21", "2021-03-07"]
    invalid += ["3/7/2021T10:00", "3/7/2021\n", "003/7/2021", "1/1/0000", "3.7.2021"]
    expected = valid | dict.fromkeys(invalid)
    assert (
        apply_column_function(spark, dates.parse_date, "string", expected) == expected
    )


def test_weekday_numbering_starts_at_zero_on_sunday(spark):
    dates_df = make_df(spark, "d date", [(date(2020, 1, 5),), (date(2020, 2, 29),)])
    parts_df = dates_df.withColumns(dates.date_parts("d")).drop("d")
    assert collect_sorted_tuples(parts_df) == [(2020, 1, 5, 0), (2020, 2, 29, 6)]


def test_hour_of_day_is_null_for_invalid_times(spark):
    expected = {0: 0, 59: 0, 100: 1, 2359: 23} | dict.fromkeys(
        [None, -1, 60, 1275, 2400]
    )
    assert apply_column_function(spark, dates.hour_of_day, "int", expected) == expected


def test_month_numbers_are_consecutive_across_years_and_round_trip(spark):
    month_numbers = apply_column_function(
        spark, dates.month_number, "int", [202011, 202012, 202101]
    )
    assert (
        month_numbers[202011] + 2 == month_numbers[202012] + 1 == month_numbers[202101]
    )
    periods = apply_column_function(
        spark, dates.period_of_month_number, "int", month_numbers.values()
    )
    assert periods == {number: period for period, number in month_numbers.items()}


def test_normalize_code_uppercases_and_trims_spaces_but_not_tabs(spark):
    expected = {" op ": "OP", "Op\t": "OP\t", "  ": "", None: None}
    assert (
        apply_column_function(spark, codes.normalize_code, "string", expected)
        == expected
    )


def test_weapon_flags(spark):
    unarmed = dict.fromkeys([None, "", "UNKNOWN", "Unknown firearm", "unknownish"], 0)
    armed = dict.fromkeys(
        ["KNIFE", " ", "\n", " UNKNOWN", "OF UNKNOWN KIND", "A\nUNKNOWN"], 1
    )
    by_description = apply_column_function(
        spark, codes.weapon_flag_by_description, "string", unarmed | armed
    )
    assert by_description == unarmed | armed
    by_code = {None: 0, -1: 0, -2: 1, 0: 1, 500: 1}
    assert (
        apply_column_function(spark, codes.weapon_flag_by_code, "int", by_code)
        == by_code
    )


def test_age_band_boundaries(spark):
    bounds = [(0, 17), (18, 24), (25, 34), (35, 44), (45, 54), (55, 64), (65, 200)]
    expected = {age: key for key, band in enumerate(bounds, start=1) for age in band}
    expected |= dict.fromkeys([None, -1, -2, 201, 2**31 - 1], 8)
    assert apply_column_function(spark, ages.age_band_key, "int", expected) == expected


def test_overlapping_age_bands_are_rejected():
    with pytest.raises(ValueError, match="overlap"):
        ages.age_band_key(
            "age", [ages.AgeBand(1, "a", 0, 18), ages.AgeBand(2, "b", 18, 30)]
        )


def test_valid_coordinates_are_floored_to_grid_cells(spark):
    points = [
        (0.0, 0.0),
        (None, 1.0),
        (90.1, 1.0),
        (math.nan, 1.0),
        (0.0, -0.001),
        (-90.0, 180.0),
    ]
    valid_df = make_df(spark, "lat double, lon double", points).where(
        places.has_valid_coordinates()
    )
    assert collect_sorted_tuples(valid_df.select(*places.grid_cell_columns())) == [
        (-23040, 46080),
        (0, -1),
    ]


def test_wilson_interval(spark):
    counts_df = make_df(spark, "k long, n long", [(0, 7), (7, 7), (81, 263)])
    lower, upper = statistics.wilson_interval("k", "n", 1.96)
    no_successes, all_successes, some_successes = collect_sorted_tuples(
        counts_df.select("k", lower, upper)
    )
    assert no_successes[1] == 0 and all_successes[2] == 1
    assert some_successes[1:] == pytest.approx((0.2553, 0.3662), abs=1e-4)


def test_poisson_log_tail_is_tight_upper_bound(spark):
    cases = [(3, 0.2), (12, 3.0), (60, 40.0), (1100, 1000.0)]
    df = make_df(spark, "n long, mean double", cases)
    for n, mean, log_bound in collect_sorted_tuples(
        df.select("*", statistics.poisson_log_tail("n", "mean"))
    ):
        log_terms = (
            k * math.log(mean) - mean - math.lgamma(k + 1) for k in range(n, 3 * n + 50)
        )
        exact_tail = sum(map(math.exp, log_terms))
        assert exact_tail <= math.exp(log_bound) <= 1.1 * exact_tail
