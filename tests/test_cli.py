import re

import pytest
from pyspark.sql import functions as F

from blotter import cli, schemas
from blotter.analytics.incidents import Incidents
from blotter.warehouse.dimensions import CRIME
from blotter.warehouse.incremental import load_delivery
from blotter.warehouse.star import Star, Warehouse
from tests.builders import DEFAULT_REPORT, csv_line, make_feed, make_reports
from tests.support import collect_sorted_tuples


def blotter(*args):
    return cli.main([str(arg) for arg in args])


def test_end_to_end_from_csv_to_report(spark, tmp_path):
    inbox, staging_dir, warehouse_dir, export_dir = (
        tmp_path / name for name in ("inbox", "raw", "star", "sheets")
    )
    inbox.mkdir()
    lines = [csv_line(DEFAULT_REPORT | {"dr_no": dr_no}) for dr_no in (1, 2, 2)]
    (inbox / "a.csv").write_text("\n".join([",".join(schemas.REPORT.names), *lines]))
    make_feed(spark, [{"dr_no": 3, "area_name": "South"}]).write.parquet(
        str(tmp_path / "delivery")
    )
    make_feed(spark, [{"dr_no": 3}, {"dr_no": 4}]).write.parquet(str(tmp_path / "feed"))

    assert blotter("ingest", "--inbox", inbox, "--target", staging_dir) == 0
    assert (
        blotter(
            "build",
            "--raw",
            staging_dir / "raw_incidents",
            "--warehouse",
            warehouse_dir,
        )
        == 0
    )
    assert (
        blotter(
            "load", "--delivery", tmp_path / "delivery", "--warehouse", warehouse_dir
        )
        == 0
    )
    for name in ("load", "quality", "description-drift"):
        assert (
            blotter(
                "stream",
                name,
                "--inbox",
                tmp_path / "feed",
                "--warehouse",
                warehouse_dir,
            )
            == 0
        )
    assert blotter("validate", "--warehouse", warehouse_dir) == 0
    assert blotter("export", "--warehouse", warehouse_dir, "--target", export_dir) == 0
    assert (
        blotter("report", "areas", "--warehouse", warehouse_dir, "--target", export_dir)
        == 0
    )

    areas_df = spark.read.csv(str(export_dir / "areas"), header=True)
    assert collect_sorted_tuples(areas_df) == [
        ("North", "3", "0.75"),
        ("South", "1", "0.25"),
    ]
    assert spark.read.csv(str(export_dir / "fact_crime"), header=True).count() == 4


def test_failures_set_exit_status(spark, small_data, tmp_path, capsys):
    for raw_source in (tmp_path / "nothing", "no_such_table"):
        assert blotter("build", "--raw", raw_source, "--warehouse", tmp_path) == 1
        assert "neither a path nor a table" in capsys.readouterr().err
    assert blotter("validate", "--warehouse", tmp_path) == 1
    assert "no finished build" in capsys.readouterr().err
    Warehouse.at(spark, str(tmp_path)).replace(Star.from_inputs(spark, small_data))
    assert blotter("validate", "--warehouse", tmp_path) == 1
    assert "orphan" in capsys.readouterr().err
    assert blotter("repair", "--warehouse", tmp_path, "--target", tmp_path) == 1
    assert (
        blotter("repair", "--warehouse", tmp_path, "--target", tmp_path / "sound") == 0
    )
    allow_source_nulls = ["--allow-null", "date_key", "area_key"]
    assert (
        blotter("validate", "--warehouse", tmp_path / "sound", *allow_source_nulls) == 0
    )


def test_validate_rejects_duplicate_keys_wrong_age_bands_and_missing_reports(
    spark, tmp_path, capsys
):
    make_reports(spark, [{}, {}]).write.parquet(raw_path := str(tmp_path / "raw"))
    assert blotter("build", "--raw", raw_path, "--warehouse", tmp_path / "sound") == 0
    assert (
        blotter("validate", "--raw", raw_path, "--warehouse", tmp_path / "sound") == 0
    )
    star = Warehouse.at(spark, str(tmp_path / "sound")).read()
    fact_df = star.fact
    crime_dim_df = star.dimensions[CRIME]
    duplicate_key_df = crime_dim_df.union(
        crime_dim_df.limit(1).withColumn("crime_key", F.lit(99))
    )
    invalid_stars = {
        "primary_key of fact_crime": Star(
            fact_df.withColumn("dr_no", F.lit(1)), star.dimensions
        ),
        "natural_key of dim_crime": Star(
            fact_df, star.dimensions | {CRIME: duplicate_key_df}
        ),
        "age_band of fact_crime": Star(
            fact_df.withColumn("vict_age", F.lit(5)), star.dimensions
        ),
        "row_count of fact_crime": Star(fact_df.limit(1), star.dimensions),
    }
    for expected_error, invalid_star in invalid_stars.items():
        Warehouse.at(spark, str(tmp_path / "damaged")).replace(invalid_star)
        assert (
            blotter("validate", "--raw", raw_path, "--warehouse", tmp_path / "damaged")
            == 1
        )
        assert re.search(
            rf"not accepted: \d x {expected_error}$", capsys.readouterr().err
        )


def test_report_includes_new_loads_unless_filtered_by_years_or_limits(
    spark, warehouse, tmp_path
):
    warehouse.reset()
    load_delivery(make_feed(spark, [{}, *[{"date_occ": "3/1/2026"}] * 2]), warehouse)
    path_args = ["--warehouse", warehouse.namespace.root, "--target", tmp_path]

    def run_report(name, *options):
        assert blotter("report", name, *path_args, *options) == 0
        return collect_sorted_tuples(
            spark.read.csv(str(tmp_path / name), header=True), "incidents"
        )

    assert run_report("division-volatility") == [("3",)]
    assert run_report("division-volatility", "--years", 2020, 2025) == [("1",)]
    assert run_report("areas", "--years", 2026, 2026) == [("2",)]
    assert run_report(
        "top-risk-premises", "--premise-limit", 2, "--division-limit", 2
    ) == [("3",)]
    assert (
        run_report("top-risk-premises", "--premise-limit", 2, "--division-limit", 3)
        == []
    )
    assert blotter("report", "areas", *path_args, "--premise-limit", 2) == 1


def test_dashboard_rerun_overwrites_previous_output(spark, tmp_path):
    inbox = tmp_path / "inbox"
    target = tmp_path / "dashboard"
    inbox.mkdir()
    for division in ("North", "South"):
        report = csv_line(DEFAULT_REPORT | {"dr_no": 1, "area_name": division})
        (inbox / "a.csv").write_text(f"{','.join(schemas.REPORT.names)}\n{report}\n")
        assert blotter("dashboard", "--inbox", inbox, "--target", target) == 0
    scorecard_df = spark.read.csv(
        str(target / "exports/division_scorecard"), header=True
    )
    assert collect_sorted_tuples(scorecard_df) == [("South", "2021", "1", "0.0", None)]
    assert (
        blotter("publish", "--warehouse", target / "warehouse", "--database", "city")
        == 0
    )
    assert collect_sorted_tuples(spark.table("city.dim_area"), "area_name") == [
        ("South",)
    ]


def test_lists_and_runs_built_in_jobs(spark, small_data, tmp_path, capsys):
    assert blotter("jobs") == 0
    assert "dim_status" in capsys.readouterr().out
    assert blotter("run", "dim_status", "--data", small_data, "--target", tmp_path) == 0
    result_df, table_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("result", "dim_status")
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(table_df) != []


@pytest.mark.parametrize("name", cli.ANALYSES)
def test_every_analysis_runs_on_star_schema_with_invalid_data(spark, messy_data, name):
    result_df = cli.ANALYSES[name](
        Incidents.from_star(Star.from_inputs(spark, messy_data))
    )
    assert len(set(result_df.toArrow().column_names)) == len(result_df.columns)
