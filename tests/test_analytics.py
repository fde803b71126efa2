import random
from datetime import date, timedelta
from itertools import groupby, islice

import pytest

from blotter.analytics import (
    baseline,
    emerging,
    estimates,
    series,
    staffing,
    volatility,
    weapons,
    zones,
)
from blotter.analytics.incidents import Incidents
from blotter.functions.statistics import deterministic_uniform
from blotter.operators.thresholds import Threshold
from blotter.plans import places, reporting
from blotter.plans.inputs import raw_incidents
from blotter.sources.inputs import read_raw
from blotter.warehouse.fact import with_natural_keys
from tests.builders import incidents, make_monthly_reports
from tests.support import assert_same_rows, approx_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def quarter(spark):
    counts = {
        "A": {202101: 10, 202102: 20, 202103: 30, 201912: 99},
        "B": {202101: 20, 202102: 20, 202103: 20},
        "C": {202101: 5, 202103: 15},
        "D": {202101: 7},
        None: {202101: 3},
    }
    return incidents(spark, make_monthly_reports(counts))


def test_divisions_are_ranked_by_coefficient_of_variation(quarter):
    assert collect_sorted_tuples(
        volatility.division_ranking(quarter, (2020, 2025), large=20)
    ) == approx_rows(
        ("A", 60, 20, 10, 0.5, 2, True, 1),
        ("B", 60, 20, 0, 0, 3, True, 2),
        ("C", 20, 10, 7.071068, 0.707107, 1, False, None),
        ("D", 7, 7, None, None, 4, False, None),
    )


def test_monthly_deviation_from_city_baseline(quarter):
    deviation_df = baseline.monthly_deviation(quarter, (2020, 2025))
    assert collect_sorted_tuples(deviation_df.where("division = 'A'")) == approx_rows(
        ("A", 202101, 10, 10, 0.5, 42, 0.857143, -0.357143),
        ("A", 202102, 20, 0, 1.0, 40, 0.816327, 0.183673),
        ("A", 202103, 30, -10, 1.5, 65, 1.326531, 0.173469),
    )


def test_normalization_preserves_volatility_index(quarter):
    monthly_df = baseline.with_normalized_incidents(series.monthly_counts(quarter))
    unnormalized_df, normalized_df = (
        volatility.rank_divisions(monthly_df, column).drop("volatility")
        for column in ("incidents", "normalized")
    )
    assert_same_rows(normalized_df, unnormalized_df)


def test_divisions_following_city_trend_have_no_streaks(spark):
    trend = dict(zip(range(202101, 202108), (1, 1, 1, 2, 2, 2, 2)))
    counts = {
        name: {p: n * k for p, n in trend.items()} for name, k in zip("ABC", (1, 3, 9))
    }
    assert baseline.deviation_streaks(
        incidents(spark, make_monthly_reports(counts))
    ).isEmpty()


def test_streaks_span_year_boundaries_but_not_missing_months(spark):
    periods = (202011, 202012, 202101, 202102, 202104, 202105)
    counts = {
        "A": dict(zip(periods, (9, 9, 9, 1, 1, 1))),
        "B": dict.fromkeys(periods, 5),
    }
    streaks_df = baseline.deviation_streaks(
        incidents(spark, make_monthly_reports(counts))
    )
    assert collect_sorted_tuples(streaks_df) == approx_rows(
        ("A", 202011, 202101, "above", 3, 0.4), ("B", 202011, 202101, "below", 3, -0.4)
    )


def test_daily_spike_threshold_is_exclusive(spark):
    # A mean of 1 and a standard deviation of 2/3 put the threshold at exactly 3.
    history = [0] * 6 + [2] * 6 + [1] * 16
    rows = [
        {"area_name": name, "date_occ": f"{date(2021, 1, 1) + timedelta(day):%m/%d/%Y}"}
        for name, last_day_count in (("on", 3), ("over", 4))
        for day, count in enumerate([*history, last_day_count])
        for _ in range(count)
    ]
    spikes_df = staffing.daily_spikes(incidents(spark, rows))
    assert collect_sorted_tuples(
        spikes_df, "division", "incidents", "z_score"
    ) == approx_rows(("over", 4, 4.5))


def test_remaining_staff_are_allocated_by_largest_remainder_then_name(spark):
    counts = {"b": {202101: 1}, "B": {202101: 1}, "a": {202101: 1}, "z": {202201: 4}}
    allocation_df = staffing.seasonal_allocation(
        incidents(spark, make_monthly_reports(counts)), pool=10
    )
    assert collect_sorted_tuples(allocation_df, "division", "units") == [
        ("B", 2),
        ("a", 1),
        ("b", 1),
        ("z", 6),
    ]


@pytest.fixture(scope="module")
def premises(spark):
    knife = {"weapon_used_cd": 1, "weapon_desc": "KNIFE"}
    unknown_weapon = {"weapon_used_cd": 2, "weapon_desc": "Unknown object"}
    bus = {"premis_cd": 20, "premis_desc": "BUS"}
    south = {"area_name": "South"}
    north_rows = [knife, unknown_weapon, {"premis_cd": 11}, bus | knife]
    return incidents(
        spark, [*north_rows, south, south | bus, south | bus, *[{"area": None}] * 5]
    )


def test_premise_volume_and_risk(premises):
    assert collect_sorted_tuples(
        weapons.premise_intensity(premises, reliable=3, large=3)
    ) == approx_rows(
        ("BUS", 3, 1, 1 / 3, 2, False, 1.0), ("STREET", 9, 1, 1 / 9, 1, True, 1 / 3)
    )
    report_df = weapons.risk_report(premises, premise_limit=3, large=3)
    assert collect_sorted_tuples(
        report_df.where("premise_kept AND division_kept")
    ) == approx_rows(("STREET", "North", 3, 2, 2 / 3, 2 / 9, True, True))
    thresholds = {"premise": Threshold(2), "division": Threshold(3)}
    assert collect_sorted_tuples(
        weapons.top_risk_premises(premises, 1, thresholds)
    ) == [("BUS", 1, 1, 1, 1.0)]


def test_only_local_surge_is_confirmed_as_emerging(spark):
    rng = random.Random(5)

    def make_weapon_report(y, x, month):
        position = {"lat": (5300.5 + y) / 128, "lon": (x - 4799.5) / 128}
        day = f"{month % 12 + 1}/9/{2021 + month // 12}"
        return position | {"date_occ": day, "weapon_used_cd": 1}

    # Summer volume triples in every cell, and one cell is a persistent hot spot.
    months = [
        month for month in range(24) for _ in range(3 if month % 12 in (5, 6, 7) else 1)
    ]
    rows = [
        make_weapon_report(rng.randrange(12), rng.randrange(12), rng.choice(months))
        for _ in range(6000)
    ]
    rows += [make_weapon_report(2, 2, rng.choice(months)) for _ in range(1500)]
    rows += [
        make_weapon_report(8, 8, month) for month in (11, 12, 13) for _ in range(30)
    ]
    rows += [make_weapon_report(2, 9, 3) | {"weapon_used_cd": None}] * 200
    (zone,) = emerging.emerging_zones(incidents(spark, rows)).collect()
    assert (zone.first_period, zone.last_period) == (202112, 202202)
    assert abs(zone.cell_y - 5308) <= 1 and abs(zone.cell_x + 4792) <= 1

    rows = [row for row in rows if row["weapon_used_cd"]]
    nearby_rows = [
        r
        for r in rows
        if max(abs(r["lat"] - zone.lat), abs(r["lon"] - zone.lon)) < 0.01
    ]
    surge_dates = ("12/9/2021", "1/9/2022", "2/9/2022")
    city_share = sum(row["date_occ"] in surge_dates for row in rows) / len(rows)
    assert zone.weapon_incidents == sum(
        row["date_occ"] in surge_dates for row in nearby_rows
    )
    assert zone.expected == pytest.approx(len(nearby_rows) * city_share)


def test_emerging_zones_cover_full_surge_duration_and_ignore_noise(spark):
    rng = random.Random(6)

    def make_weapon_report(y, x, month):
        position = {"lat": (5300.5 + y) / 128, "lon": (x - 4799.5) / 128}
        day = f"{month % 12 + 1}/9/{2020 + month // 12}"
        return position | {"date_occ": day, "weapon_used_cd": 1}

    noise = [
        make_weapon_report(rng.randrange(40), rng.randrange(40), rng.randrange(72))
        for _ in range(12_000)
    ]
    assert emerging.emerging_zones(incidents(spark, noise)).isEmpty()
    year_long_surge = [make_weapon_report(5, 5, month) for month in range(36, 48)] * 12
    recurring_surge = [
        make_weapon_report(30, 30, month) for month in (6, 7, 8, 60, 61)
    ] * 25
    zones_df = emerging.emerging_zones(
        incidents(spark, noise + year_long_surge + recurring_surge)
    )
    expected_periods = [(202007, 202009), (202301, 202312), (202501, 202502)]
    assert (
        collect_sorted_tuples(zones_df, "first_period", "last_period")
        == expected_periods
    )


def test_supplemented_risk_zones_are_confirmed_surges(spark, medium_data):
    risk_zones = places.supplemented_risk_zones(spark, medium_data).collect()
    assert risk_zones and all(
        zone.confirmed and zone.risk_ratio > 1 for zone in risk_zones
    )


def test_diffuse_surge_is_confirmed_on_coarse_grid(spark):
    def make_weapon_report(y, x, month):
        position = {"lat": (5300.5 + y) / 128, "lon": (x - 4799.5) / 128}
        return position | {"date_occ": f"{month}/9/2021", "weapon_used_cd": 1}

    rows = [
        make_weapon_report(y, x, month)
        for y in range(12)
        for x in range(72)
        for month in range(1, 13)
    ]
    rows += [make_weapon_report(y, x, 5) for y in range(12) for x in range(24, 36)]
    confirmed_df = emerging.emerging_zones(incidents(spark, rows))
    actual = collect_sorted_tuples(
        confirmed_df,
        *emerging.GRID_CELL_KEY,
        "first_period",
        "last_period",
        "weapon_incidents",
    )
    assert actual == [(32, 1326, -1193, 202105, 202105, 288)]


@pytest.mark.parametrize("tables", ["medium_data", "messy_data"])
def test_emerging_zones_do_not_overlap(spark, request, tables):
    all_incidents = raw_incidents(spark, request.getfixturevalue(tables))
    detected_zones = emerging.emerging_zones(all_incidents, watch_level=0.001).collect()

    def get_fine_cell_range(zone, cell):
        scale = max(emerging.GRID_RESOLUTIONS) // zone.cells_per_degree
        return range((cell - 1) * scale, (cell + 2) * scale)

    covered_cells = [
        (y, x, period)
        for zone in detected_zones
        for y in get_fine_cell_range(zone, zone.cell_y)
        for x in get_fine_cell_range(zone, zone.cell_x)
        for period in range(zone.first_period, zone.last_period + 1)
    ]
    assert len(covered_cells) == len(set(covered_cells))
    assert all(zone.risk_ratio > 1 and zone.p_value <= 0.001 for zone in detected_zones)


@pytest.mark.parametrize("tables", ["medium_data", "messy_data"])
def test_approx_distinct_locations_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    locations_by_group = {}
    reports_df = with_natural_keys(read_raw(spark, data_dir))
    for area, day, lat, lon in collect_sorted_tuples(
        reports_df, "area", "date_occ", "lat", "lon"
    ):
        is_complete = None not in (area, day, lat, lon)
        if is_complete and abs(lat) <= 90 and abs(lon) <= 180 and (lat or lon):
            for group in ((area, day.year), (area, None), (None, None)):
                locations_by_group.setdefault(group, set()).add((lat, lon))
    approx_counts = collect_sorted_tuples(
        places.approx_distinct_locations(spark, data_dir)
    )
    assert {(area, year): count for area, year, count in approx_counts} == {
        group: pytest.approx(len(locations), rel=0.05, abs=2)
        for group, locations in locations_by_group.items()
    }


@pytest.mark.parametrize("tables", ["medium_data", "messy_data"])
def test_sample_is_representative_of_population(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    population_df = raw_incidents(spark, data_dir).rows.select(
        "dr_no", "division", "weapon_used_cd"
    )
    strata = population_df.fillna("none").toPandas().groupby("division")
    sample = reporting.spreadsheet_sample(spark, data_dir).fillna("none").toPandas()
    assert sample.dr_no.is_unique and set(sample.division) == set(strata.groups)
    for division, sampled in sample.groupby("division"):
        stratum = strata.get_group(division)
        assert (
            len(sampled) == min(500, len(stratum))
            and sampled.dr_no.isin(stratum.dr_no).all()
        )
        assert sampled.weight.sum() == pytest.approx(len(stratum))
        weapon_rate = (stratum.weapon_used_cd != -1).mean()
        assert sampled.weapon_flag.mean() == pytest.approx(weapon_rate, abs=0.08)
        lower_half_shares = [
            (rows.dr_no <= stratum.dr_no.median()).mean() for rows in (sampled, stratum)
        ]
        assert lower_half_shares[0] == pytest.approx(lower_half_shares[1], abs=0.08)


def test_sample_is_independent_of_partitioning(spark, small_data):
    raw_df = read_raw(spark, small_data)
    sample_df, repartitioned_sample_df = (
        estimates.stratified_sample(Incidents.from_reports(df), per_division=5)
        for df in (raw_df, raw_df.repartition(7))
    )
    assert_same_rows(sample_df, repartitioned_sample_df)


def test_volatility_is_decomposed_by_source(spark):
    months = [(year, month) for year in (2020, 2021) for month in range(1, 13)]
    patterns = {
        "growing": lambda year, month: year - 2019,
        "seasonal": lambda year, month: month,
        "steady": lambda year, month: 2,
        "tiny": lambda year, month: (year + month) % 2,
        "unstable": lambda year, month: 20 * ((year + month) % 2),
    }
    counts = {
        name: {100 * y + m: count_fn(y, m) for y, m in months}
        for name, count_fn in patterns.items()
    }
    sources_df = volatility.volatility_sources(
        incidents(spark, make_monthly_reports(counts)), (2020, 2021)
    )
    assert collect_sorted_tuples(
        sources_df.drop("incidents", "stray_incidents")
    ) == approx_rows(
        ("growing", 1, 0, 0, 0),
        ("seasonal", 0, 1, 0, 0),
        ("steady", None, None, None, None),
        ("tiny", 0, 0, 11 / 12, 1 / 12),
        ("unstable", 0, 0, 11 / 240, 229 / 240),
    )


def test_division_without_incidents_transfers_all_staff(spark):
    counts = {"A": {202101: 4}, "B": {202101: 1, 202107: 3}, "C": {202107: 2}}
    transfers_df = staffing.staff_transfers(
        incidents(spark, make_monthly_reports(counts)), pool=10
    )
    assert collect_sorted_tuples(transfers_df) == [
        (1, "B", "A", 2),
        (1, "C", "A", 2),
        (7, "A", "B", 2),
        (7, "A", "C", 2),
    ]


def test_rate_shift_separates_mix_and_rate_effects(spark):
    def make_year_reports(year, division, premise, armed_count, unarmed_count):
        report = {
            "date_occ": f"1/1/{year}",
            "area_name": division,
            "premis_cd": premise,
        }
        return [report | {"weapon_used_cd": 1}] * armed_count + [report] * unarmed_count

    mix_shift_rows = make_year_reports(2021, "moved", 1, 1, 0) + make_year_reports(
        2021, "moved", 2, 0, 3
    )
    mix_shift_rows += make_year_reports(2022, "moved", 1, 3, 0) + make_year_reports(
        2022, "moved", None, 0, 1
    )
    rate_shift_rows = make_year_reports(2021, "armed", 1, 1, 3) + make_year_reports(
        2022, "armed", 1, 3, 1
    )
    shifts_df = weapons.rate_shift(
        incidents(
            spark,
            mix_shift_rows
            + rate_shift_rows
            + make_year_reports(2024, "armed", 1, 1, 0),
        )
    )
    assert collect_sorted_tuples(shifts_df) == [
        ("armed", 2022, 0.75, 0.5, 0, 0.5),
        ("moved", 2022, 0.75, 0.5, 0.5, 0),
    ]


def test_hot_spot_persistence_counts_cells_with_no_later_incidents(spark):
    counts = {(2021, 10): 5, (2021, 20): 5, (2021, 30): 1, (2022, 10): 3, (2022, 40): 1}
    rows = [
        {"date_occ": f"1/1/{year}", "lat": float(lat), "weapon_used_cd": 1}
        for (year, lat), count in counts.items()
        for _ in range(count)
    ]
    assert collect_sorted_tuples(
        zones.hot_spot_persistence(incidents(spark, rows))
    ) == [(2022, 2, 4, 2, 1, 0.75)]


def test_place_concentration_matches_gini_definition(spark):
    counts = [5, 3, 3, 3, 1, 1, 1, 1]
    rows = [{"lat": 40.0 + i} for i, count in enumerate(counts) for _ in range(count)]
    gini = sum(abs(a - b) for a in counts for b in counts) / (
        2 * len(counts) * sum(counts)
    )
    concentration_df = zones.place_concentration(
        incidents(spark, [*rows, {"lat": None}])
    )
    assert collect_sorted_tuples(concentration_df) == approx_rows(
        ("North", 18, 8, 3, gini)
    )


@pytest.mark.parametrize("size", [1, 7, 64])
def test_sample_selects_lowest_sampling_keys_per_division(spark, messy_data, size):
    all_incidents = raw_incidents(spark, messy_data)
    keyed_rows = collect_sorted_tuples(
        all_incidents.rows.select(
            "division", deterministic_uniform("dr_no") * 1e9, "dr_no"
        )
    )
    expected = [
        row[2:]
        for _, rows in groupby(keyed_rows, lambda r: r[0])
        for row in islice(rows, size)
    ]
    assert collect_sorted_tuples(
        estimates.stratified_sample(all_incidents, size), "dr_no"
    ) == sorted(expected)


def test_level_shifts_detect_step_change_but_not_seasonality(spark):
    months = [
        100 * year + month for year in range(2020, 2026) for month in range(1, 13)
    ]
    seasonal_counts = {period: 9 if period % 100 == 7 else 1 for period in months}
    shifted_counts = {
        period: count + 5 * (period >= 202304)
        for period, count in seasonal_counts.items()
    }
    rows = make_monthly_reports(
        {"seasonal": seasonal_counts, "stepped": shifted_counts}
    )
    assert collect_sorted_tuples(volatility.level_shifts(incidents(spark, rows))) == [
        ("seasonal", 202101, 20, 20, 0),
        ("stepped", 202304, 20, 80, 6),
    ]


def test_reporting_boundaries_and_outlier_dates_are_not_level_shifts(spark):
    steady_counts = {
        100 * year + month: 20 for year in range(2019, 2023) for month in range(1, 13)
    }
    outlier_counts = {190001: 1, 201705: 1, 203001: 1}
    all_incidents = incidents(
        spark, make_monthly_reports({"A": steady_counts | outlier_counts})
    )
    assert collect_sorted_tuples(volatility.level_shifts(all_incidents)) == [
        ("A", 202001, 240, 240, 0)
    ]
    sources_df = volatility.volatility_sources(all_incidents)
    assert collect_sorted_tuples(
        sources_df, "incidents", "stray_incidents", "trend_share"
    ) == [(963, 3, None)]
    districts_df = volatility.district_ranking(all_incidents)
    assert collect_sorted_tuples(districts_df, "incidents", "empty_months") == [
        (963, 0)
    ]


def test_all_dated_incidents_are_counted_without_year_filter(spark):
    counts = {"A": {201412: 1, 201501: 2, 202512: 3, 202601: 4}}
    all_incidents = incidents(
        spark, [row | {"weapon_used_cd": 1} for row in make_monthly_reports(counts)]
    )
    assert collect_sorted_tuples(
        volatility.division_ranking(all_incidents), "incidents"
    ) == [(10,)]
    for analysis in (weapons.rate_shift, zones.hot_spot_persistence):
        assert collect_sorted_tuples(analysis(all_incidents), "year") == [
            (2015,),
            (2026,),
        ]


def test_repeat_requires_same_offence_and_location_within_time_window(spark):
    rows = [
        {"date_occ": f"{day}/2021"} for day in ("1/1", "1/1", "1/29", "2/27", "2/30")
    ]
    rows += [{"lat": 41.6}, {"lat": None}, {"crm_cd": None}]
    assert collect_sorted_tuples(zones.repeat_risk(incidents(spark, rows))) == [
        (-1, 1, 0, 0),
        (110, 5, 2, 0.4),
    ]
