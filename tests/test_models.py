from pathlib import Path

import numpy as np
import pytest

from blotter.errors import NotConvergedWarning
from blotter.functions.places import has_valid_coordinates
from blotter.models import clusters, forecast, weapon_probability
from blotter.operators.clustering import TOLERANCE, k_means
from blotter.plans import demand, places, weapon_risk
from blotter.plans.inputs import raw_incidents
from tests.builders import make_df, incidents, make_monthly_reports
from tests.support import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.filterwarnings("error::blotter.errors.NotConvergedWarning")


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def scatter(points):
    return ((points - points.mean(axis=0)) ** 2).sum()


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize("tables", ["small_data", "messy_data"])
def test_expected_counts_match_dense_iterative_proportional_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    filtered_incidents = (
        raw_incidents(spark, data_dir).where("area IS NOT NULL").dated((2020, 2025))
    )
    rows = np.array(
        collect_sorted_tuples(filtered_incidents.rows, "area", "month", "premis_cd")
    )
    labels, indices = zip(
        *(np.unique(column, return_inverse=True) for column in rows.T)
    )
    observed = np.zeros([len(values) for values in labels])
    np.add.at(observed, indices, 1)
    fitted = np.ones_like(observed)
    for axis in (2, 1, 0) * 10:
        marginals = fitted.sum(axis, keepdims=True)
        fitted *= observed.sum(axis, keepdims=True) / np.where(
            marginals > 0, marginals, 1
        )
    cells = np.nonzero(fitted)
    keys = [values[index] for values, index in zip(labels, cells)]
    expected = [*keys, observed[cells], fitted[cells], observed[cells] / fitted[cells]]
    actual = collect_sorted_tuples(demand.seasonal_premise_baseline(spark, data_dir))
    np.testing.assert_allclose(actual, np.column_stack(expected), rtol=1e-10)


@pytest.mark.parametrize("tables", ["small_data", "medium_data"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, tables):
    forecast_pdf = demand.monthly_demand_forecast(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    assert (forecast_pdf.groupby("division").size() == 12).all()
    errors = (
        forecast_pdf[["forecast", "year_before"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < errors.year_before


def test_forecast_is_finite_and_has_no_holdout_leakage(spark, messy_data):
    all_incidents = raw_incidents(spark, messy_data)
    with_holdout_df = forecast.forecast_demand(all_incidents, (2020, 2024)).drop(
        "actual"
    )
    without_holdout_df = forecast.forecast_demand(
        all_incidents.where("year < 2025"), (2020, 2024)
    ).drop("actual")
    assert_same_rows(without_holdout_df, with_holdout_df)
    assert all(
        0 <= value < np.inf
        for (value,) in collect_sorted_tuples(with_holdout_df, "forecast")
    )


def test_forecast_defaults_to_year_after_last_complete_year(spark):
    periods = [
        100 * year + month for year in range(2026, 2030) for month in range(1, 13)
    ]
    all_incidents = incidents(
        spark, make_monthly_reports({"A": dict.fromkeys(periods[5:-9], 3)})
    )
    forecast_rows = collect_sorted_tuples(
        forecast.forecast_demand(all_incidents), "period", "forecast"
    )
    assert forecast_rows == [(period, pytest.approx(3)) for period in periods[-12:]]


def test_forecast_captures_trend_and_seasonality(spark):
    years = range(2020, 2025)
    counts = {
        "rising": {100 * y + 7: 200 * (y - 2019) for y in years},
        "gone": {202001: 900},
        "newcomer": {202503: 4},
    }
    forecast_df = forecast.forecast_demand(
        incidents(spark, make_monthly_reports(counts)), (2020, 2024)
    )
    assert forecast_df.count() == 24
    high_demand_rows = collect_sorted_tuples(
        forecast_df.where("forecast > 20"), "division", "period", "forecast"
    )
    assert high_demand_rows == [("rising", 202507, pytest.approx(1200, rel=0.01))]


@pytest.mark.parametrize("tables", ["medium_data", "messy_data"])
def test_incidents_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = np.array(
        collect_sorted_tuples(
            raw_incidents(spark, data_dir).where(has_valid_coordinates()).rows,
            "lat",
            "lon",
        )
    )
    centroids_pdf = (
        places.demand_centres(spark, data_dir).toPandas().sort_values(["lat", "lon"])
    )
    distances = squared_distances(points, centroids_pdf[["lat", "lon"]].to_numpy())
    nearest = distances.argmin(axis=1)
    assert centroids_pdf.centre_id.tolist() == list(range(1, 21))
    assert centroids_pdf.incidents.tolist() == np.bincount(nearest).tolist()
    np.testing.assert_allclose(
        centroids_pdf.squared_error, np.bincount(nearest, distances.min(axis=1))
    )
    assert centroids_pdf.squared_error.sum() <= 0.07 * scatter(points)


@pytest.mark.parametrize("addresses", [0, 1, 3, 25])
def test_demand_centres_handle_few_addresses_in_one_grid_cell(spark, addresses):
    rows = [{"lat": 41.5 + i / 1e5} for i in range(addresses)] * 2 + [{"lat": None}]
    cluster_sizes = collect_sorted_tuples(
        clusters.demand_centres(incidents(spark, rows)), "incidents"
    )
    assert (
        len(cluster_sizes) == min(addresses, 20)
        and np.sum(cluster_sizes) == 2 * addresses
    )


def test_districts_are_assigned_to_nearest_cluster(spark, medium_data):
    filtered_incidents = (
        raw_incidents(spark, medium_data)
        .dated((2020, 2025))
        .where("rpt_dist_no IS NOT NULL")
    )
    district_months_pdf = filtered_incidents.rows.select(
        "rpt_dist_no", "month"
    ).toPandas()
    counts_pdf = district_months_pdf.value_counts().unstack(fill_value=0)
    counts_pdf = (
        counts_pdf[counts_pdf.sum(axis=1) >= 24].sort_index().sort_index(axis=1)
    )
    result_pdf = (
        demand.district_season_clusters(spark, medium_data)
        .orderBy("rpt_dist_no")
        .toPandas()
    )
    assert result_pdf.rpt_dist_no.tolist() == counts_pdf.index.tolist()
    assert result_pdf.incidents.tolist() == counts_pdf.sum(axis=1).tolist()
    assert result_pdf.peak_month.tolist() == counts_pdf.idxmax(axis=1).tolist()
    profiles = counts_pdf.div(counts_pdf.mean(axis=1), axis=0).to_numpy()
    assignments = result_pdf.cluster.to_numpy()
    groups = [profiles[assignments == cluster_id] for cluster_id in range(3)]
    nearest = squared_distances(
        profiles, np.array([g.mean(axis=0) for g in groups])
    ).argmin(axis=1)
    assert (nearest == assignments).mean() >= 0.95
    assert sum(map(scatter, groups)) <= 0.9 * scatter(profiles)


def test_districts_with_same_seasonal_profile_share_cluster(spark):
    monthly_counts = [(1, 1, 24), (2, 1, 90), (3, 7, 30), (4, 7, 23)]
    rows = [
        {"rpt_dist_no": d, "date_occ": f"{m}/1/2021"}
        for d, m, n in monthly_counts
        for _ in range(n)
    ]
    first, second, third = collect_sorted_tuples(
        clusters.district_season_clusters(incidents(spark, rows))
    )
    assert first[-1] == second[-1] != third[-1]


@pytest.mark.parametrize("tables", ["small_data", "medium_data"])
def test_weapon_model_outperforms_baseline_on_holdout_year(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    examples_pdf = weapon_probability.build_examples(
        raw_incidents(spark, data_dir)
    ).toPandas()
    scored_pdf = weapon_risk.weapon_probability_model(spark, data_dir).toPandas()
    assert sorted(scored_pdf.dr_no) == sorted(
        examples_pdf.dr_no[examples_pdf.year >= 2025]
    )
    baseline_loss = log_loss(
        scored_pdf.weapon_flag,
        examples_pdf.weapon_flag[examples_pdf.year < 2025].mean(),
    )
    assert (
        log_loss(scored_pdf.weapon_flag, scored_pdf.probability) <= 0.85 * baseline_loss
    )
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.weapon_flag.mean(), abs=0.06
    )


@pytest.mark.parametrize("history", [[], [{}] * 50, [{"weapon_used_cd": 1}] * 50])
def test_scores_unseen_values_with_empty_or_single_class_training_data(spark, history):
    model = weapon_probability.train_model(
        weapon_probability.build_examples(incidents(spark, history))
    )
    edge_cases = [
        {},
        {"crm_cd": 999, "area": 99},
        {"crm_cd": None, "area": None, "time_occ": 9999},
    ]
    scored_df = weapon_probability.score(
        model, weapon_probability.build_examples(incidents(spark, edge_cases))
    )
    assert [
        0 < probability < 1
        for (probability,) in collect_sorted_tuples(scored_df, "probability")
    ] == [True] * 3


def test_saving_model_creates_new_version_and_keeps_previous(spark, namespace):
    model = weapon_probability.train_model(
        weapon_probability.build_examples(incidents(spark, [{}]))
    )
    paths = [weapon_probability.save_model_version(model, namespace) for _ in range(2)]
    assert [Path(path).name for path in paths if Path(path).is_dir()] == [
        "version-1",
        "version-2",
    ]


def test_k_means_centroids_converge_to_cluster_means(spark):
    points = np.random.default_rng(0).uniform(size=(2000, 2))
    centroids = np.array(
        k_means(make_df(spark, "x double, y double", points.tolist()), "xy", 12)
    )
    nearest = squared_distances(points, centroids).argmin(axis=1)
    means = np.array(
        [points[nearest == cluster_id].mean(axis=0) for cluster_id in range(12)]
    )
    assert np.abs(means - centroids).max() <= TOLERANCE


def test_warns_when_fit_does_not_converge(spark, small_data):
    points_df = spark.range(500).selectExpr("sin(id) AS x", "cos(3 * id) AS y")
    with pytest.warns(NotConvergedWarning):
        k_means(points_df, "xy", 12, max_steps=1)
    examples_df = weapon_probability.build_examples(raw_incidents(spark, small_data))
    with pytest.warns(NotConvergedWarning):
        weapon_probability.train_model(examples_df, max_steps=2)
