from datetime import date

import pytest
from pyspark.sql import functions as F

from blotter import schemas
from blotter.analytics import weapons
from blotter.analytics.incidents import Incidents
from blotter.errors import (
    IntegrityCheckError,
    LiveWarehouseError,
    RefusedInputError,
    IncompleteBuildError,
)
from blotter.functions.codes import UNKNOWN_LABEL
from blotter.quality import integrity, screening
from blotter.warehouse.bridge import build_offence_bridge
from blotter.warehouse.build import build_warehouse
from blotter.warehouse.dimensions import AREA, CRIME, DATE, PREMIS, STATUS, WEAPON
from blotter.warehouse.star import Star, Warehouse
from tests.builders import make_reports
from tests.support import Stop, assert_same_rows, stop_at_write, collect_sorted_tuples

N = None
EDGE_COLUMNS = [name for name in schemas.REPORT.names[:15] if name != "time_occ"]
# Synthetic reports with tied or mostly null descriptions, incomplete areas and unknown-member codes.
EDGE_ROWS = [
    (
        1,
        "01/05/2020 0:00",
        1,
        "N",
        101,
        110,
        "THEFT",
        10,
        "STREET",
        100,
        "KNIFE",
        "IC",
        "Open",
        0,
    ),
    (2, "1/5/2020", 1, "N", 101, 110, "THEFT", 10, "STREET", N, N, " ic ", "Open", 17),
    (
        3,
        "02/29/2020",
        1,
        "N",
        102,
        110,
        "LARCENY",
        10,
        "ROAD",
        500,
        "UNKNOWN",
        "Ic",
        "Pending",
        18,
    ),
    (4, N, 2, "S", 201, 120, "FRAUD", 20, "BUS", 100, N, "AA", "Arrest", 64),
    (
        5,
        "03/02/2020",
        N,
        "S",
        201,
        120,
        "FORGERY",
        20,
        "BUS",
        510,
        "Unknown gun",
        N,
        N,
        65,
    ),
    (6, "03/02/2020", 2, N, 201, 130, N, N, N, 600, "", " ", "Blank", 200),
    (7, "03/02/2020", 2, "S", N, 130, "ARSON", -1, "LEGACY", N, N, "AA", "Arrest", 201),
    (8, "12/31/2021", 2, "S", 201, 140, N, 20, "BUS", 100, "KNIFE", "AA", "Arrest", -1),
    (9, "12/31/2021", 2, "S", 201, 140, N, 10, "STREET", N, N, "unk", "Legacy", -2),
    (
        10,
        "12/31/2021",
        2,
        "S",
        201,
        140,
        "ASSAULT",
        10,
        "STREET",
        N,
        N,
        "AA",
        "Arrest",
        N,
    ),
    (11, "12/31/2021", 1, "N", 101, N, N, 10, "STREET", N, N, "IC", "Open", 25),
    (11, "12/31/2021", 1, "N", 101, N, N, 10, "STREET", N, N, "IC", "Open", 45),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_reports(spark, [dict(zip(EDGE_COLUMNS, row)) for row in EDGE_ROWS])


@pytest.fixture(scope="module")
def built(spark, raw, tmp_path_factory):
    warehouse = Warehouse.at(spark, str(tmp_path_factory.mktemp("star")))
    build_warehouse(raw, warehouse, refuse_invalid_dates=True)
    return warehouse


def assert_same_star(actual, expected):
    for name, expected_df in expected.tables().items():
        assert_same_rows(actual.tables()[name], expected_df)


def test_dimensions(built):
    expected = {
        DATE: [
            (date(2020, 1, 5), 2020, 1, 5, 0),
            (date(2020, 2, 29), 2020, 2, 29, 6),
            (date(2020, 3, 2), 2020, 3, 2, 1),
            (date(2021, 12, 31), 2021, 12, 31, 5),
        ],
        AREA: [(1, "N", 101), (1, "N", 102), (2, "S", 201), (2, "S", N), (2, N, 201)],
        CRIME: [
            (110, "THEFT"),
            (120, "FORGERY"),
            (130, "ARSON"),
            (140, N),
            (-1, UNKNOWN_LABEL),
        ],
        PREMIS: [(-1, "LEGACY"), (10, "STREET"), (20, "BUS")],
        WEAPON: [
            (100, "KNIFE"),
            (500, "UNKNOWN"),
            (510, "Unknown gun"),
            (600, ""),
            (-1, UNKNOWN_LABEL),
        ],
        STATUS: [("", "Blank"), ("AA", "Arrest"), ("IC", "Open"), ("UNK", "Legacy")],
    }
    for dimension, members in expected.items():
        expected_rows = [(key, *member) for key, member in enumerate(members, start=1)]
        assert collect_sorted_tuples(built.dimension(dimension)) == expected_rows


def test_fact_keys(built):
    fact_df = built.read().fact
    assert fact_df.schema == schemas.FACT
    assert collect_sorted_tuples(fact_df, "dr_no", *schemas.FOREIGN_KEYS) == [
        (1, 1, 1, 1, 2, 1, 3, 1),
        (2, 1, 1, 1, 2, 5, 3, 1),
        (3, 2, 2, 1, 2, 2, 3, 2),
        (4, N, 3, 2, 3, 1, 2, 6),
        (5, 3, N, 2, 3, 3, 4, 7),
        (6, 3, N, 3, 1, 4, 1, 7),
        (7, 3, N, 3, 1, 5, 2, 8),
        (8, 4, 3, 4, 3, 1, 2, 8),
        (9, 4, 3, 4, 2, 5, 4, 8),
        (10, 4, 3, 4, 2, 5, 2, 8),
        (11, 4, 1, 5, 2, 5, 3, 3),
    ]


def test_load_summary(raw, built):
    (summary,) = collect_sorted_tuples(
        integrity.summarize_load(raw.count(), built.read())
    )
    assert summary == (12, 11, 4, 5, 5, 3, 5, 4, 8, 1, 3, 0, 0, 0, 0, 0, 4)


def test_raw_table_and_star_schema_produce_same_incidents(raw, built):
    raw_incidents = Incidents.from_reports(raw)
    star_incidents = Incidents.from_star(built.read())
    area_columns = ("area", "rpt_dist_no")
    surrogate_keys = ("crime_key", "premis_key", "weapon_key")
    assert_same_rows(
        *(
            incidents.rows.drop(*surrogate_keys, *area_columns)
            for incidents in (star_incidents, raw_incidents)
        )
    )
    assert_same_rows(
        *(
            incidents.in_divisions().rows.drop(*surrogate_keys)
            for incidents in (star_incidents, raw_incidents)
        )
    )
    flags_df = weapons.with_weapon_flags(star_incidents)
    assert_same_rows(flags_df, weapons.with_weapon_flags(raw_incidents))
    assert collect_sorted_tuples(flags_df.where("flag_by_desc = 1"), "dr_no") == [
        (1,),
        (4,),
        (8,),
    ]
    assert collect_sorted_tuples(
        flags_df.where("flag_by_desc < flag_by_code"), "dr_no"
    ) == [(3,), (5,), (6,)]


def test_integrity_checks_detect_corrupt_fact_table(raw, built):
    star = built.read()
    integrity.require_valid_build(raw, star)
    is_first_report = F.col("dr_no") == 1
    corrupt_facts = {
        "12 facts for 11 reports": star.fact.union(star.fact.where(is_first_report)),
        "1 facts with an orphan crime_key": star.fact.replace(5, 99, "crime_key"),
        "10 facts without status_key": star.fact.withColumn(
            "status_key", F.when(is_first_report, 1)
        ),
    }
    for message, fact_df in corrupt_facts.items():
        with pytest.raises(IntegrityCheckError, match=message):
            integrity.require_valid_build(raw, Star(fact_df, star.dimensions))


def test_star_schema_is_queryable_through_sql_views(spark, built):
    for _ in range(2):
        built.register_views("analytics")
    assert spark.table("analytics.fact_crime").columns == schemas.FACT.names
    query = "SELECT dr_no FROM analytics.fact_crime JOIN analytics.dim_crime USING (crime_key)"
    assert collect_sorted_tuples(spark.sql(f"{query} WHERE crm_cd_desc = 'ARSON'")) == [
        (6,),
        (7,),
    ]


def test_csv_export_round_trips_every_table(built, namespace):
    assert_same_star(built.read().export_csv(namespace), built.read())


def test_bridge_weights_sum_to_one_per_incident(built):
    star = built.read()
    codes = {"crm_cd_2": F.lit(130), "crm_cd_3": F.lit(999), "crm_cd_4": F.lit(130)}
    fact_df = (
        star.fact.where("dr_no = 1")
        .withColumns(codes)
        .union(star.fact.where("dr_no = 2"))
    )
    bridge_df = build_offence_bridge(Star(fact_df, star.dimensions))
    assert collect_sorted_tuples(bridge_df) == [
        (1, 1, 130, 3, 0.5),
        (1, 2, 999, N, 0.5),
    ]


def test_area_conflicts_suggest_most_common_number_and_name(spark):
    conflicting_rows = [
        {"area_name": "NORTH"},
        {"area": 2},
        {"area": N},
        {"area_name": N},
        {"rpt_dist_no": N},
    ]
    conflicts_df = screening.find_area_conflicts(
        make_reports(spark, [{}, {}, *conflicting_rows])
    )
    faults = ["no_area", "no_district", "no_name", "other_area", "other_name"]
    actual = collect_sorted_tuples(
        conflicts_df, "fault", "suggested_area", "suggested_name"
    )
    assert actual == [(fault, 1, "North") for fault in faults]


def test_empty_input_builds_only_unknown_members_and_age_bands(spark, warehouse):
    (summary,) = collect_sorted_tuples(
        build_warehouse(make_reports(spark, []), warehouse)
    )
    assert summary == (0, 0, 0, 0, 1, 1, 1, 1, 8, 0, 0, 0, 0, 0, 0, 0, 0)


def test_rejected_input_preserves_existing_warehouse(spark, built, warehouse):
    warehouse.replace(built.read())
    with pytest.raises(RefusedInputError, match="dr_no"):
        build_warehouse(make_reports(spark, [{}, {"dr_no": None}]), warehouse)
    invalid_dates_df = make_reports(
        spark, [{"date_occ": text} for text in (N, "", "02/30/2020", "02/30/2020")]
    )
    with pytest.raises(RefusedInputError, match="invalid dates"):
        build_warehouse(invalid_dates_df, warehouse, refuse_invalid_dates=True)
    audit_df = spark.read.parquet(warehouse.audit.path("invalid_dates"))
    assert collect_sorted_tuples(audit_df) == [("", 1, 2), ("02/30/2020", 2, 3)]
    assert_same_star(warehouse.read(), built.read())
    assert build_warehouse(invalid_dates_df, warehouse).first().date_null == 4


def test_live_warehouse_rejects_replacing_individual_tables(built):
    star = built.read()
    with pytest.raises(LiveWarehouseError):
        built.replace_dimensions({CRIME: star.dimensions[CRIME].limit(1)})
    with pytest.raises(LiveWarehouseError):
        built.replace_fact(star.fact.limit(1))
    assert built.read().fact.count() == 11


@pytest.mark.parametrize(
    "table, after", [("dim_crime", False), ("fact_crime", False), ("fact_crime", True)]
)
def test_interrupted_rebuild_is_unreadable_until_rerun(
    spark, raw, built, warehouse, table, after
):
    build_warehouse(make_reports(spark, [{"dr_no": 999, "crm_cd": 5}]), warehouse)
    warehouse.publish_load(built.read().fact, "later")
    unrelated_df = warehouse.namespace.write("notes", spark.range(3))
    with stop_at_write(table, after=after), pytest.raises(Stop):
        build_warehouse(raw, warehouse)
    with pytest.raises(IncompleteBuildError):
        warehouse.read()
    build_warehouse(raw, warehouse)
    assert_same_star(warehouse.read(), built.read())
    assert unrelated_df.count() == 3
