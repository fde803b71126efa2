import random
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import clustering, dedupe, joins, members
from blotter.operators.apportioning import compute_rebalancing_transfers
from blotter.operators.fitting import fit_margins
from blotter.operators.layout import tile_by_quantiles
from blotter.operators.numbering import assign_surrogate_keys
from blotter.operators.quantiles import compute_discrete_quantiles
from blotter.operators.regions import label_connected_regions
from blotter.operators.runs import build_validity_periods
from blotter.operators.thresholds import (
    Threshold,
    filter_rows_by_group_size,
    filter_cells_by_group_size,
)
from tests.builders import make_df
from tests.support import collect_sorted_tuples


def test_most_frequent_value_counts_nulls_and_prefers_non_null_on_ties(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (2, "z"),
        (3, None),
        (3, None),
        (3, "a"),
        (None, "x"),
    ]
    df = make_df(
        spark, "code int, text string", [*rows, (4, ""), (4, "A"), (5, "a"), (5, "B")]
    )
    result_df = members.get_most_frequent_value(df, ["code"], "text")
    assert collect_sorted_tuples(result_df) == [
        (1, "a", 1),
        (2, "z", 1),
        (3, None, 2),
        (4, "", 1),
        (5, "B", 1),
    ]


def test_find_missing_members_treats_nulls_as_equal(spark):
    existing_df = make_df(spark, "a int, b string", [(1, None), (2, "x")])
    incoming_df = make_df(spark, "a int, b string", [(1, None), (1, "x"), (2, None)])
    assert collect_sorted_tuples(
        members.find_missing_members(existing_df, incoming_df, ["a", "b"])
    ) == [(1, "x"), (2, None)]


def test_dimension_lookup_does_not_drop_or_duplicate_rows(spark):
    fact_df = make_df(spark, "code int", [(1,), (1,), (2,), (None,)])
    dimension_df = make_df(spark, "key long, code int", [(9, 1), (4, 1), (5, None)])
    result_df = joins.with_dimension_key(fact_df, dimension_df, ["code"], "key")
    assert collect_sorted_tuples(result_df) == [(1, 4), (1, 4), (2, None), (None, None)]


def test_find_rows_to_insert_keeps_first_row_per_new_key(spark):
    existing_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    incoming_df = make_df(
        spark, "seq int, key int", [(1, 1), (3, 2), (2, 2), (2, 2), (4, None)]
    )
    assert collect_sorted_tuples(
        dedupe.find_rows_to_insert(existing_df, incoming_df, "key", ["seq"])
    ) == [(2, 2)]


def test_join_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 32)
    incoming_df = make_df(
        spark, "id int", [(key,) for key in (*range(-50, 50), 7, None)]
    )
    retained_keys = {
        key
        for (key,) in collect_sorted_tuples(
            joins.prefilter_for_join(spark.range(-5000, 5000), incoming_df, "id")
        )
    }
    assert retained_keys >= set(range(-50, 50)) and len(retained_keys) < 1000


def test_is_broadcastable_requires_size_within_threshold(spark, namespace, monkeypatch):
    stored_df = namespace.write("numbers", spark.range(1000))
    assert joins.is_broadcastable(stored_df)
    assert not joins.is_broadcastable(spark.range(10**12))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert not joins.is_broadcastable(stored_df)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("partitions", [1, 3, 20])
def test_surrogate_keys_do_not_depend_on_partitioning(spark, partitions):
    sorted_rows = [(a, b) for a in (-3, 0, 7, None) for b in (*range(100), None)]
    shuffled_df = make_df(
        spark,
        "a int, b int",
        random.Random(partitions).sample(sorted_rows, len(sorted_rows)),
    )
    keyed_df = assign_surrogate_keys(
        shuffled_df.repartition(partitions), ["a", "b"], "key"
    )
    assert collect_sorted_tuples(keyed_df) == [
        (key, *member) for key, member in enumerate(sorted_rows, start=1)
    ]


def test_thresholds_are_exclusive(spark):
    counts_df = make_df(
        spark, "name string, n long", [("at", 45_000), ("over", 45_001), (None, 90_000)]
    )
    assert collect_sorted_tuples(
        filter_cells_by_group_size(counts_df, {"name": Threshold(45_000)}, "n"), "name"
    ) == [("over",)]
    # In floating point, 0.29 times 100 is just under 29.
    counts_df = make_df(
        spark, "name string, n long", [("at", 29), ("over", 30), (None, 41)]
    )
    assert collect_sorted_tuples(
        filter_cells_by_group_size(counts_df, {"name": Threshold(99, 0.29)}, "n"),
        "name",
    ) == [("over",)]


def test_group_sizes_are_computed_before_filtering(spark):
    df = make_df(spark, "a string, b string", ["px", "py", "pz", "qx", "rx"])
    filtered_df = filter_rows_by_group_size(
        df, {"a": Threshold(2), "b": Threshold(2)}, "rows"
    )
    assert collect_sorted_tuples(filtered_df) == [("p", "x", 3, 3)]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("hot_key_rows", [100, 10_000])
def test_validity_periods_with_and_without_hot_keys(spark, hot_key_rows):
    rng = random.Random(1)
    keys = [1] * 300 + [2] * 150 + [rng.randrange(3, 40) for _ in range(100)]
    rows = [
        (key, rng.randrange(30), seq, rng.choice("aab")) for seq, key in enumerate(keys)
    ]
    expected = []
    for key, history in groupby(sorted(rows), lambda row: row[0]):
        starts = [next(run) for _, run in groupby(history, lambda row: row[3])]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, i + 1, start[3], start[1], ends[i]) for i, start in enumerate(starts)
        ]
    versions_df = make_df(
        spark, "key int, at int, seq int, value string", rows + rows[::7]
    )
    periods_df = build_validity_periods(
        versions_df, "key", ["at", "seq"], "value", hot_key_rows
    )
    assert collect_sorted_tuples(periods_df) == expected


def test_tiling_enables_file_skipping_on_either_key(spark, namespace):
    grid_df = spark.range(128 * 128).selectExpr(
        "id", "id % 128 AS x", "id div 128 AS y"
    )
    stored_df = namespace.write(
        "grid", tile_by_quantiles(grid_df, ("x", "y"), "id", 64, grid_df)
    )
    for key in "xy":
        file_ranges = collect_sorted_tuples(
            stored_df.groupBy("_metadata.file_name").agg(F.min(key), F.max(key))
        )
        files_scanned = [
            sum(low <= value <= high for _, low, high in file_ranges)
            for value in range(128)
        ]
        assert len(file_ranges) == 64 and np.mean(files_scanned) < 64 / 5


def test_tiling_splits_hot_key_pairs_across_partitions(spark):
    df = spark.range(8000).selectExpr("id", "IF(id % 2 = 0, 5, NULL) AS x", "-1 AS y")
    partition_sizes_df = (
        tile_by_quantiles(df, ("x", "y"), "id", 8, df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in collect_sorted_tuples(partition_sizes_df)) < 2000


def flood_fill(cells):
    regions = {}
    for min_cell in sorted(cells):
        frontier = [min_cell]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in regions:
                regions[cell] = min_cell
                frontier += [
                    (y + dy, x + dx) for dy, dx in product((-1, 0, 1), repeat=2)
                ]
    return sorted((*cell, *min_cell) for cell, min_cell in regions.items())


SHAPES = {
    "scatter": set(
        random.Random(3).sample(list(product(range(-20, 20), repeat=2)), 650)
    ),
    "snake": {
        (y, x)
        for y in range(60)
        for x in range(30)
        if y % 2 == 0 or x == 29 * (y % 4 // 2)
    },
    "diagonals": {(i, -i) for i in range(-40, 40)}
    | {(i, 2 + abs(i)) for i in range(5, 30)},
    "islands": {(0, 0), (0, 2), (23040, -46080), (23040, 46080)},
    "nothing": set(),
}


@pytest.mark.parametrize("shape", SHAPES)
def test_connected_regions_match_flood_fill(spark, shape):
    cells_df = make_df(spark, "cell_y int, cell_x int", SHAPES[shape])
    assert collect_sorted_tuples(
        label_connected_regions(cells_df, tile_bits=2)
    ) == flood_fill(SHAPES[shape])


def test_fitting_two_margins_returns_independence_table(spark):
    cells_df = make_df(
        spark, "a int, b int, n long", [(0, 0, 10), (0, 1, 30), (1, 0, 40), (1, 1, 20)]
    )
    fitted_df = fit_margins(cells_df, "n", [["a"], ["b"]], sweeps=2)
    assert [row[-1] for row in collect_sorted_tuples(fitted_df)] == pytest.approx(
        [20, 20, 30, 30]
    )


@pytest.mark.parametrize("k, expected", [(3, 3), (9, 5)])
def test_k_means_replaces_unused_and_duplicate_centres(spark, monkeypatch, k, expected):
    monkeypatch.setattr(
        clustering, "_fitted_centres", lambda *_: [(0.5,), (0.5,), (99.0,)]
    )
    points_df = make_df(
        spark, "id int, x double", enumerate([0.1, 0.1, 0.1, 1.0, 2.0, 3.0, -1e-7])
    )
    centres = clustering.k_means(points_df, ["x"], k)
    assigned_clusters_df = (
        clustering.assign_to_centres(points_df, ["x"], centres)
        .select("cluster")
        .distinct()
    )
    assert len(set(centres)) == assigned_clusters_df.count() == expected


def test_k_means_fits_centres_on_all_points(spark):
    points_df = spark.range(1000).selectExpr("double(id % 2 * 100 + id % 5) AS x")
    np.testing.assert_allclose(
        clustering.k_means(points_df, ["x"], 2), [(2,), (102,)], rtol=1e-12
    )


def test_k_means_centres_are_weighted_means(spark):
    points_df = make_df(spark, "x double, n long", [(0.0, 3), (4.0, 1), (100.0, 1)])
    assert clustering.k_means(points_df, ["x"], 2, weight="n") == [(1.0,), (100.0,)]


def test_discrete_quantiles_return_observed_values(spark):
    df = make_df(
        spark, "k string, v int", [("a", 9), ("a", -1), ("a", None), (None, 5), ("b",)]
    )
    quantiles_df = compute_discrete_quantiles(
        df, ["k"], "v", {"half": 50, "more": 51}, "n"
    )
    assert collect_sorted_tuples(quantiles_df) == [("a", 2, -1, 9), (None, 1, 5, 5)]


def test_rebalancing_zeroes_all_balances_with_bounded_transfer_count(spark):
    rng = random.Random(2)
    balances = {}
    for group in range(20):
        surpluses = [rng.randrange(-4, 5) for _ in range(group)]
        balances |= {
            (group, party): n for party, n in enumerate([*surpluses, -sum(surpluses)])
        }
    balances_df = make_df(
        spark, "g int, party int, n long", [(*key, n) for key, n in balances.items()]
    )
    transfers = collect_sorted_tuples(
        compute_rebalancing_transfers(balances_df, "party", "n", "g")
    )
    for group, source, target, units in transfers:
        assert (
            balances[group, source] >= units > 0 and balances[group, target] <= -units
        )
        balances[group, source] -= units
        balances[group, target] += units
    assert not any(balances.values())
    assert all(
        len(list(group_transfers)) <= group
        for group, group_transfers in groupby(transfers, lambda transfer: transfer[0])
    )
