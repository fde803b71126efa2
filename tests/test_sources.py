import math
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from blotter import schemas
from blotter.errors import RefusedInputError, UnsafeOverwriteError
from blotter.sources import extracts, scratch
from blotter.sources.batches import BatchTable, add_to_totals
from blotter.sources.exports import export_csv
from blotter.sources.inputs import read_reports
from blotter.sources.namespace import conform_to_schema
from tests.builders import DEFAULT_REPORT, csv_line, make_df, make_reports
from tests.support import assert_same_rows, collect_sorted_tuples

# Synthetic strings: every short combination of characters that CSV code tends to mishandle.
SPECIAL_CHARACTERS = '", a\\\t\n\r\0\uffff\ufeff#😀'
EDGE_CASE_STRINGS = [None, "\\N", "null", '"x", ' * 20_000] + [
    "".join(chars)
    for length in range(4)
    for chars in product(SPECIAL_CHARACTERS, repeat=length)
]


def create_lines_df(spark, lines):
    rows = [(index, "a.csv", index + 2, line) for index, line in enumerate(lines)]
    return make_df(spark, schemas.EXTRACT_LINES, [(-1, "a.csv", 1, "a header"), *rows])


def build_raw_line(**fields):
    """Build a CSV line from the given fields without quoting or escaping them."""
    return ",".join(
        ({"dr_no": "1"} | fields).get(name, "") for name in schemas.REPORT.names
    )


def test_malformed_lines_are_rejected_with_first_failure_reason(spark):
    # These lines are intentionally malformed.
    expected = {
        build_raw_line(status='"open'): ("quoting", None),
        build_raw_line(status='o"pen'): ("quoting", None),
        build_raw_line(status='"op"en', dr_no=""): ("quoting", None),
        build_raw_line(status=' "op"'): ("quoting", None),
        '"': ("quoting", None),
        "": ("field_count", None),
        build_raw_line(dr_no="") + ",": ("field_count", None),
        build_raw_line(dr_no="", area="x"): ("no_dr_no", None),
        build_raw_line(dr_no='""'): ("no_dr_no", None),
        build_raw_line(dr_no=str(2**63)): ("bad_number", "dr_no"),
        build_raw_line(area=str(2**31), lat="x"): ("bad_number", "area"),
        build_raw_line(crm_cd_4="1\n"): ("bad_number", "crm_cd_4"),
    }
    for age in ("+1", " 1", "1.0", "-", "١", '"""1"'):
        expected[build_raw_line(vict_age=age)] = ("bad_number", "vict_age")
    for lon in ("1e3", ".5", "5.", "NaN", "1d", "9" * 400):
        expected[build_raw_line(lon=lon)] = ("bad_number", "lon")
    accepted_df, rejected_df = extracts.parse_lines(create_lines_df(spark, expected))
    rejected_rows = collect_sorted_tuples(rejected_df, "line", "reason", "bad_column")
    assert {line: tuple(error) for line, *error in rejected_rows} == expected
    assert accepted_df.isEmpty()


def test_parser_accepts_quoted_zero_padded_and_boundary_numbers(spark):
    lines_df = create_lines_df(
        spark,
        [
            build_raw_line(
                dr_no='"7"',
                area='""',
                vict_age="0" * 30 + "5",
                lat='"-0.50"',
                status='""',
            ),
            build_raw_line(
                dr_no=str(2**63 - 1), area=str(-(2**31)), vict_age="-0", lat="999"
            ),
        ],
    )
    accepted_df, rejected_df = extracts.parse_lines(lines_df)
    values = collect_sorted_tuples(
        accepted_df, "dr_no", "area", "vict_age", "lat", "status"
    )
    assert values == [(7, None, 5, -0.5, ""), (2**63 - 1, -(2**31), 0, 999.0, None)]
    assert rejected_df.isEmpty()


def test_parser_preserves_edge_case_strings(spark):
    rows = [{"dr_no": 1, "status": text, "crm_cd_4": 4} for text in EDGE_CASE_STRINGS]
    accepted_df, _ = extracts.parse_lines(create_lines_df(spark, map(csv_line, rows)))
    values = collect_sorted_tuples(accepted_df, "load_seq", "status", "crm_cd_4")
    assert values == [(index, text, 4) for index, text in enumerate(EDGE_CASE_STRINGS)]


def test_lines_are_numbered_in_order_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    expected = []
    for name, count, line_end in [
        ("a.csv", 300, "\n"),
        ("b.csv", 2, "\r\n"),
        ("c.csv", 90, "\n"),
    ]:
        lines = [
            "header",
            "",
            *(csv_line(DEFAULT_REPORT | {"dr_no": n}) for n in range(count)),
        ]
        (tmp_path / name).write_bytes(line_end.join(lines).encode())
        expected += [
            (name, line_no, text) for line_no, text in enumerate(lines, start=1)
        ]
    lines_df = extracts.read_csv_lines(spark, str(tmp_path))
    assert collect_sorted_tuples(lines_df) == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_csv_export_round_trip_is_lossless(spark, namespace):
    numbers = [None, 0.1 + 0.2, -1e-300, math.inf, math.nan]
    dates = [None, date(1, 1, 1), date(2024, 2, 29)]
    rows = [
        (text, i, numbers[i % 5], dates[i % 3], text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = make_df(
        spark, "first string, id long, x double, day date, last string", [(), *rows]
    )
    assert_same_rows(export_csv(namespace, "sheet", df), df)


def test_csv_export_overwrites_previous_output_and_limits_rows_per_file(
    spark, namespace, monkeypatch
):
    export_csv(namespace, "sheet", spark.range(100, 200))
    monkeypatch.setattr("blotter.sources.exports.ROWS_PER_FILE", 2)
    export_csv(namespace, "sheet", spark.range(0, 3, numPartitions=1))
    files = sorted(Path(namespace.path("sheet")).glob("*.csv"))
    assert [file.read_text() for file in files] == ["id\n0\n1\n", "id\n2\n"]


def test_write_rejects_overwriting_folder_with_unrelated_files(spark, namespace):
    notes_path = Path(namespace.path("table/notes.txt"))
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("mine")
    with pytest.raises(UnsafeOverwriteError):
        namespace.write("table", spark.range(1))
    assert notes_path.read_text() == "mine"


def test_write_rejects_overwriting_source_table(spark, namespace):
    stored_df = namespace.write("table", spark.range(3))
    with pytest.raises(UnsafeOverwriteError):
        namespace.write("table", stored_df.where("id > 0"))
    assert (
        namespace.write("table", namespace.write("table copy", stored_df)).count() == 3
    )


def test_read_reports_derives_missing_load_seq_from_row_content(spark, namespace):
    rows = [{"dr_no": 1, "crm_cd_1": 5}] * 2 + [{"dr_no": 1, "crm_cd_2": 5}]
    external_df = (
        make_reports(spark, rows).drop("load_seq").selectExpr("'note' AS remark", "*")
    )
    external_df.withColumnRenamed("dr_no", "DR_NO").createOrReplaceTempView(
        "foreign_reports"
    )
    namespace.write("foreign", external_df.repartition(3))
    catalog_df = read_reports(spark, "foreign_reports")
    assert catalog_df.dtypes == make_reports(spark, []).dtypes
    assert len(set(collect_sorted_tuples(catalog_df, "load_seq"))) == 2
    assert_same_rows(read_reports(spark, namespace.path("foreign")), catalog_df)


def test_read_reports_rejects_table_with_missing_columns(spark, namespace):
    namespace.write("partial", make_reports(spark, [{}]).drop("lat", "status"))
    with pytest.raises(RefusedInputError, match="status, lat"):
        read_reports(spark, namespace.path("partial"))


def test_conform_to_schema_reorders_and_casts_but_rejects_missing_columns(spark):
    df = make_df(spark, "b int, extra int, a string", [(1, 2, "x")])
    target_schema = schemas.columns(a=schemas.TEXT, b=schemas.BIGINT)
    assert conform_to_schema(df, target_schema).dtypes == [
        ("a", "string"),
        ("b", "bigint"),
    ]
    with pytest.raises(AnalysisException):
        conform_to_schema(df.drop("a"), target_schema)


def test_add_to_totals_is_idempotent_per_batch(spark, namespace):
    totals = BatchTable(namespace, "totals")
    add_to_totals(
        totals, 0, make_df(spark, "k string, n int", [("a", 1), (None, 2)]), ["k"]
    )
    deltas_df = make_df(spark, "k string, n int", [("a", -1), (None, 1), ("b", 5)])
    for _ in range(2):
        assert collect_sorted_tuples(add_to_totals(totals, 1, deltas_df, ["k"])) == [
            ("b", 5),
            (None, 3),
        ]
    assert totals.finished_batches() == 2


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file,) = scratch.materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_defaults_to_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    first_path, second_path = (
        Path(scratch.get_shared_folder(session)) for _ in range(2)
    )
    assert first_path == second_path and first_path.parent == tmp_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
