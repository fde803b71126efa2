"""Test jobs against a small synthetic dataset with manually calculated expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from blotter import schemas
from blotter.plans import weapon_risk
from blotter.plans.catalog import get_all_jobs
from blotter.session import map_concurrently
from blotter.warehouse.dimensions import AREA, CRIME, DATE, PREMIS, STATUS, WEAPON
from tests.builders import DEFAULT_REPORT, make_arrow_table, make_reports
from tests.support import approx_rows, collect_sorted_tuples

N, T, F = None, True, False
UNKNOWN = "UNKNOWN / NOT PROVIDED"

SOUTH = {"area": 2, "area_name": "South", "rpt_dist_no": 201}
BUS = {"premis_cd": 20, "premis_desc": "BUS"}
FRAUD = {"crm_cd": 120, "crm_cd_desc": "FRAUD"}
KNIFE = {"weapon_used_cd": 1, "weapon_desc": "KNIFE"}
UNKNOWN_WEAPON = {"weapon_used_cd": 2, "weapon_desc": "Unknown object"}

# North has 3 and 1 incidents in January and February 2021, and 1 and 1 in 2022. South has 1 and 1,
# then 1 and 2. The 2nd of January 2021 and 2022 fell on weekends, the 2nd of February on weekdays.
JAN_21, FEB_21, JAN_22, FEB_22 = (
    {"date_occ": f"{month}/2/{year}"} for year in (2021, 2022) for month in (1, 2)
)
RAW_ROWS = [
    JAN_21 | KNIFE | {"crm_cd_1": 110, "crm_cd_2": 120},
    JAN_21 | UNKNOWN_WEAPON | {"crm_cd_1": 120, "crm_cd_2": 110, "crm_cd_3": 130},
    JAN_21 | {"crm_cd_1": 110, "crm_cd_2": 110, "time_occ": 2400},
    FEB_21 | FRAUD | {"status": " cl"},
    JAN_22 | BUS | KNIFE,
    FEB_22 | {"vict_age": N, "crm_cd_desc": "LARCENY"},
    JAN_21 | SOUTH | FRAUD,
    FEB_21 | SOUTH | FRAUD | BUS | KNIFE,
    JAN_22 | SOUTH | FRAUD | BUS,
    FEB_22 | SOUTH | BUS | {"vict_age": 17, "vict_sex": "F"},
    FEB_22 | SOUTH,
    {"area": N, "date_occ": "2/30/2021"},
    FEB_22 | SOUTH | {"load_seq": 11, "dr_no": 11},
    FEB_22 | SOUTH | {"dr_no": 1},
]
FEED_ROWS = [
    {},
    {"dr_no": N, "date_occ": "?"},
    {"date_occ": N, "rpt_dist_no": N, "vict_age": 201},
]

# Edge cases: a firearm and a premise with null codes, a duplicate code, and a null district.
DIMENSION_ROWS = {
    DATE: [(1, date(2021, 1, 2), 2021, 1, 2, 6), (2, date(2022, 2, 2), 2022, 2, 2, 3)],
    AREA: [(1, 2, "South", 201), (2, 2, "South", N)],
    CRIME: [(1, 110, "THEFT"), (2, -1, UNKNOWN)],
    PREMIS: [(1, 10, "STREET"), (2, N, "PIER")],
    WEAPON: [(1, N, "PISTOL"), (2, 5, "UNKNOWN"), (3, 5, "CLUB"), (4, -1, UNKNOWN)],
    STATUS: [(1, "OP", "Open")],
}
# dr_no, then the foreign keys for date, area, offence, premise, weapon, status and age band.
FACT_ROWS = [
    (11, 2, 1, 1, 1, 1, 1, 3),
    (11, 2, 2, 1, 1, 2, 1, 3),
    (10, 2, 2, 1, 2, 3, 1, 3),
    (99, 1, 1, 7, 1, 4, 1, 8),
    (N, N, 1, 7, 1, 4, 1, 3),
]

# Sample standard deviation of monthly counts over 72 months, four of which have incidents.
NORTH_SPREAD = ((12 - 36 / 72) / 71) ** 0.5
SOUTH_SPREAD = ((7 - 25 / 72) / 71) ** 0.5
CORRELATION = (7 - 30 / 72) / 71 / NORTH_SPREAD / SOUTH_SPREAD
SQRT_2 = 2**0.5

# Job name -> (filter condition, columns to compare, expected rows).
EXPECTED = {
    "seasonal_volatility_report": (
        "month = 1",
        "incidents volatility volatility_index volatility_rank capacity_gap city_incidents",
        [(2, SQRT_2 / 2, SQRT_2 / 5, 2, 0.5, 6), (4, SQRT_2, SQRT_2 / 3, 1, -1, 6)],
    ),
    "local_vs_citywide_report": (
        "month = 2",
        "division normalized city_index deviation volatility_index volatility_rank",
        [
            ("North", 2 / 3, 10 / 11, -8 / 33, SQRT_2 / 3, 1),
            ("South", 1.2, 10 / 11, 16 / 55, SQRT_2 / 5, 2),
        ],
    ),
    "yearly_volatility_rank": (
        "true",
        "division year months volatility_index volatility_rank rank_change",
        [
            ("North", 2021, 2, SQRT_2 / 2, 1, N),
            ("North", 2022, 2, 0, 2, -1),
            ("South", 2021, 2, 0, 2, N),
            ("South", 2022, 2, SQRT_2 / 3, 1, 1),
        ],
    ),
    "district_volatility": (
        "true",
        "rpt_dist_no incidents empty_months volatility volatility_index rank_in_division",
        [
            (101, 6, 68, NORTH_SPREAD, NORTH_SPREAD * 12, 1),
            (201, 5, 68, SOUTH_SPREAD, SOUTH_SPREAD * 72 / 5, 1),
        ],
    ),
    "citywide_correlation": (
        "division = 'North'",
        "incidents correlation local_share",
        [(6, CORRELATION, 1 - CORRELATION**2)],
    ),
    "monthly_pivot": (
        "division = 'North'",
        "year m01 m02 m03 total",
        [(2021, 3, 1, N, 4), (2022, 1, 1, N, 2)],
    ),
    "hour_weekday_profile": (
        "division = 'North' AND day_of_week IN (0, 6)",
        "day_of_week hour incidents share",
        [(0, 12, 1, 1 / 6), (6, 12, 2, 1 / 3), (6, N, 1, 1 / 6)],
    ),
    "roster_gaps": (
        "true",
        "area period units incidents needed_units staffing_gap",
        [(1, 202101, 10, 3, 15, -5), (1, 202103, 4, 0, N, N), (2, 202101, 10, 1, 5, 5)],
    ),
    "weapon_rate_by_division": (
        "true",
        "division incidents weapon_incidents weapon_rate recorded_rate large",
        [("North", 6, 2, 1 / 3, 0.5, F), ("South", 5, 1, 0.2, 0.2, F)],
    ),
    "premise_adjusted_weapon_rate": (
        "true",
        "division weapon_incidents expected_incidents risk_ratio",
        [("North", 3, 27 / 14, 14 / 9), ("South", 1, 29 / 14, 14 / 29)],
    ),
    "risk_zone_grid": (
        "true",
        "cell_y cell_x incidents weapon_incidents nearby_incidents nearby_rate",
        [(10_624, -9_600, 12, 4, 12, 1 / 3)],
    ),
    "trend_over_time": (
        "true",
        "year month incidents year_before growth",
        [
            (2021, 1, 4, N, N),
            (2021, 2, 2, N, N),
            (2022, 1, 2, 4, -0.5),
            (2022, 2, 3, 2, 0.5),
        ],
    ),
    "area_comparison": (
        "true",
        "division incidents share",
        [("North", 6, 0.5), ("South", 5, 5 / 12), (N, 1, 1 / 12)],
    ),
    "weapon_usage": (
        "true",
        "weapon_used_cd weapon_desc incidents share",
        [
            (-1, UNKNOWN, 8, 2 / 3),
            (1, "KNIFE", 3, 0.25),
            (2, "Unknown object", 1, 1 / 12),
        ],
    ),
    "victim_demographics": (
        "true",
        "age_group_label vict_sex incidents share",
        [("0-17", "F", 1, 1 / 12), ("25-34", N, 10, 5 / 6), (UNKNOWN, N, 1, 1 / 12)],
    ),
    "weekend_vs_weekday": (
        "true",
        "day_type incidents days incidents_per_day",
        [("weekday", 5, 2, 2.5), ("weekend", 6, 2, 3)],
    ),
    "top_offences_by_division": (
        "division = 'South'",
        "offence_rank crm_cd_desc incidents share concentration",
        [(1, "FRAUD", 3, 0.6, 0.6 * 11 / 4), (2, "THEFT", 2, 0.4, 0.4 * 11 / 7)],
    ),
    "offence_pairs": (
        "true",
        "code_a code_b incidents incidents_a incidents_b lift",
        [(110, 120, 2, 3, 2, 1), (110, 130, 1, 3, 1, 1), (120, 130, 1, 2, 1, 1.5)],
    ),
    "status_by_offence": (
        "true",
        "crm_cd status incidents share",
        [(110, "OP", 8, 1), (120, "CL", 1, 0.25), (120, "OP", 3, 0.75)],
    ),
    "check_row_counts": (
        "true",
        "area raw_rows fact_rows repeated_rows later_versions counts_match",
        [(1, 6, 6, 0, 0, T), (2, 7, 5, 1, 1, F), (N, 1, 1, 0, 0, T)],
    ),
    "raw_column_profile": (
        "column_name IN ('area', 'weapon_desc')",
        "column_name row_count null_rows distinct_values blank_rows max_length",
        [("area", 14, 1, 2, N, N), ("weapon_desc", 14, 10, 2, 0, 14)],
    ),
    "description_conflicts": (
        "true",
        "dimension code variants winner winner_rows runner_up runner_up_rows winner_share",
        [("crime", 110, 2, "THEFT", 9, "LARCENY", 1, 0.9)],
    ),
    "feed_preflight": (
        "true",
        "load_seq fault severe",
        [
            (2, "bad_date", T),
            (2, "no_dr_no", T),
            (3, "incomplete_area", F),
            (3, "no_date", F),
            (3, "unknown_age", F),
        ],
    ),
    "warehouse_reconciliation": (
        "dr_no BETWEEN 10 AND 99",
        "dr_no state stored_rows",
        [(10, "changed", 1), (11, "same", 2), (12, "missing", 0), (99, "extra", 1)],
    ),
    "check_unique_keys": (
        "duplicate_keys + null_keys > 0",
        "table_name key_name duplicate_keys surplus_rows null_keys passed",
        [
            ("prior_dim_area", "natural", 0, 0, 1, T),
            ("prior_dim_premis", "natural", 0, 0, 1, T),
            ("prior_dim_weapon", "natural", 1, 1, 1, F),
            ("prior_fact", "primary", 1, 1, 1, F),
        ],
    ),
    "check_orphan_keys": (
        "true",
        "key_name key_value orphan_rows first_dr_no",
        [("crime_key", 7, 2, 99)],
    ),
    "check_unknown_members": (
        "true",
        "key_name key_value unknown_rows",
        [("age_group_key", 8, 1), ("crime_key", 2, 0), ("weapon_key", 4, 2)],
    ),
    "warehouse_acceptance": (
        "NOT passed",
        "check_name subject violations accepted",
        [
            ("age_band", "prior_fact", 1, F),
            ("natural_key", "prior_dim_weapon", 1, F),
            ("null_key", "date_key", 1, F),
            ("orphan_key", "crime_key", 2, F),
            ("primary_key", "prior_fact", 2, F),
            ("row_count", "prior_fact", 7, F),
        ],
    ),
    "incident_cube": (
        "NOT by_year AND NOT by_division",
        "by_premise premise incidents weapon_incidents weapon_rate",
        [(F, N, 5, 2, 0.4), (T, "PIER", 1, 1, 1), (T, "STREET", 4, 1, 0.25)],
    ),
    "weapon_flag_desc": (
        "dr_no IN (10, 11)",
        "dr_no weapon_desc flag_by_desc",
        [(10, "CLUB", 1), (11, "PISTOL", 1), (11, "UNKNOWN", 0)],
    ),
    "premise_volume": (
        "true",
        "premise incidents volume_rank",
        [("PIER", 1, 2), ("STREET", 4, 1)],
    ),
    "weapon_rate_drilldown": (
        "true",
        "premise division incidents weapon_rate",
        [("PIER", "South", 1, 1), ("STREET", "South", 4, 0.25)],
    ),
    "monthly_counts": (
        "true",
        "division period incidents",
        [("South", 202101, 1), ("South", 202202, 3)],
    ),
    "period_dashboards": (
        "true",
        "run premise incidents weapon_rate months volatility_index",
        [
            ("all", "PIER", 1, 1, 2, SQRT_2 / 2),
            ("all", "STREET", 3, 1 / 3, 2, SQRT_2 / 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def fill_defaults(rows):
        rows_with_ids = (
            {"load_seq": n, "dr_no": n} | row for n, row in enumerate(rows, start=1)
        )
        return [DEFAULT_REPORT | row for row in rows_with_ids]

    def to_dicts(schema, rows):
        return [dict(zip(schema.names, row)) for row in rows]

    roster = [
        (1, 1, 202101, 3),
        (2, 1, 202101, 10),
        (3, 1, 202101, -1),
        (4, 2, 202101, 10),
    ]
    roster += [(5, 1, 202103, 4), (6, 1, 202113, 4)]
    tables = {
        "raw_incidents": (fill_defaults(RAW_ROWS), schemas.RAW),
        "incident_feed": (fill_defaults(FEED_ROWS), schemas.FEED),
        "staff_on_duty": (to_dicts(schemas.ROSTER, roster), schemas.ROSTER),
        "prior_fact": (fill_defaults(to_dicts(schemas.FACT, FACT_ROWS)), schemas.FACT),
    }
    tables |= {
        f"prior_{d.table}": (to_dicts(d.schema, rows), d.schema)
        for d, rows in DIMENSION_ROWS.items()
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), data_dir / f"{name}.parquet")

    def run_job(name):
        condition, columns, _ = EXPECTED[name]
        return collect_sorted_tuples(
            get_all_jobs()[name](spark, str(data_dir)).where(condition),
            *columns.split(),
        )

    return map_concurrently(spark, EXPECTED, run_job)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert results[name] == approx_rows(*EXPECTED[name][2])


def test_charts_and_dashboards_include_only_groups_above_thresholds(
    spark, namespace, tmp_path
):
    def make_premise(name, code):
        return {"premis_cd": code, "premis_desc": name}

    # North has 45,001 incidents and South 45,000. Each premise is named after its incident count.
    rows = [make_premise(str(n), n) for n in (1000, 1001, 2000, 2001) for _ in range(n)]
    rows += [KNIFE] * 38_999 + [SOUTH | KNIFE] * 9_000 + [SOUTH] * 36_000
    make_reports(spark, rows).write.parquet(f"{tmp_path}/raw_incidents.parquet")

    weapon_risk.weapon_intensity_exploration(spark, str(tmp_path), namespace.root)
    chart_df = spark.read.parquet(namespace.path("premise_intensity_chart"))
    expected_rates = [("1001", 0), ("2000", 0), ("2001", 0), ("STREET", 1)]
    assert collect_sorted_tuples(chart_df, "premise", "focus_rate") == expected_rates

    weapon_risk.weapon_risk_report(spark, str(tmp_path), namespace.root)
    dashboard_df = spark.read.parquet(namespace.path("weapon_risk_dashboard"))
    assert collect_sorted_tuples(dashboard_df, "premise", "division") == [
        ("2001", "North"),
        ("STREET", "North"),
    ]

    spread_df = weapon_risk.weapon_rate_spread(spark, str(tmp_path)).where("spread > 0")
    assert collect_sorted_tuples(spread_df) == approx_rows(("STREET", 2, 0.2, 1, 0.8))
