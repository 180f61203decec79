"""Tests for parsing and ingesting delimited files. All lines, valid or malformed, are synthetic."""

import numpy as np
import pytest

from cellarscope.plans import ingest
from cellarscope.schema import FIELDS
from cellarscope.sources.catalog import SCHEMAS
from cellarscope.sources.exports import (
    read_exports_from_table,
    read_exports,
    read_delimited,
    with_parsed_fields,
)
from cellarscope.sources.outputs import OutputFolder
from tests.support.checks import assert_rows_equal
from tests.support.made_up import HEADER, INF, NAN

VALID_LINE = ";".join(["1"] * 11 + ["5"])

# Maps each raw line to its expected leading fields; all remaining fields are null.
PARSE_CASES = {
    "1;2;3": (1, 2, 3),
    "4;bad;6": (4, None, 6),
    ' 1.5 ;" 2 ";"3"': (1.5, 2, 3),
    "0.1;+.5e1;-5.": (float(np.float32(0.1)), 5, -5),
    'NaN;"Inf";-Inf;1e50': (NAN, INF, -INF, INF),
    '7,5;12.5%;"";７.２;−1;n/a;8': (None, None, None, None, None, None, 8),
    '1;"a;""b"";c";3': (1, None, 3),
    '"C:\\";2': (None, 2),
    "# tray changed": (),
    ";;;": (),
    HEADER: (),
    ";".join(map(str, range(15))): tuple(range(12)),
    f'{VALID_LINE};"{"note; " * 6000}"': (1,) * 11 + (5,),
}
EXPECTED_ROWS = [
    (*fields, *[None] * (12 - len(fields))) for fields in PARSE_CASES.values()
]
FILE_LINES = ["", " \t", "9;9;9", *PARSE_CASES, "  "]


def create_lines_df(spark, files: dict[int, list[str]]):
    rows = [
        (file_id, *line)
        for file_id, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows[::-1], SCHEMAS["lab_lines"])


def test_table_and_file_sources_parse_identically(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\r\n".join(FILE_LINES), encoding="utf-8")
    table_exports = read_exports_from_table(create_lines_df(spark, {1: FILE_LINES}))
    assert_rows_equal(
        with_parsed_fields(table_exports.lines).select(*FIELDS), EXPECTED_ROWS
    )
    assert_rows_equal(
        with_parsed_fields(read_exports(spark, tmp_path).lines).select(*FIELDS),
        EXPECTED_ROWS,
    )
    assert_rows_equal(read_delimited(spark, str(tmp_path)), EXPECTED_ROWS)


def test_skips_exactly_one_header_per_file(spark):
    files = {
        1: ["h", "a", "b"],
        2: ["", "", "", "h", "c"],
        3: ["h"],
        4: [" "],
        5: ["d", "d"],
    }
    exports = read_exports_from_table(create_lines_df(spark, files))
    assert_rows_equal(
        exports.lines, [(1, 2, "a"), (1, 3, "b"), (2, 5, "c"), (5, 2, "d")]
    )
    assert_rows_equal(exports.files, [(file_id,) for file_id in files])


def test_parses_line_with_thousands_of_fields(spark):
    lines = spark.createDataFrame([('1;"a;b";3' + ";4" * 30_000,)], "raw_line string")
    assert_rows_equal(
        with_parsed_fields(lines).select(*FIELDS), [(1, None, 3, *[4] * 9)]
    )


def test_parses_fuzzed_input_without_dropping_lines(spark, tmp_path):
    tokens = [
        '"',
        '""',
        ";",
        ";",
        "1",
        ".",
        "e",
        "-",
        " ",
        "\t",
        "\\",
        "#",
        "NaN",
        "é",
        "\0",
    ]
    rng = np.random.default_rng(10)
    lines = [
        "".join(tokens[index] for index in rng.integers(len(tokens), size=line_no % 40))
        + "7"
        for line_no in range(3000)
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]), encoding="utf-8")
    from_table = with_parsed_fields(
        read_exports_from_table(create_lines_df(spark, {1: [HEADER, *lines]})).lines
    )
    from_file = with_parsed_fields(read_exports(spark, tmp_path).lines)
    assert_rows_equal(from_table.select("raw_line"), [(line,) for line in lines])
    assert_rows_equal(
        from_file.drop("file_id"), from_table.drop("file_id", "line_no").collect()
    )


def test_profile_writes_schema_preview_and_counts(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *[VALID_LINE] * 30, "?"]))
    counts = ingest.profile_exports(spark, tmp_path / "export.csv", tmp_path / "out")
    assert_rows_equal(counts, [(5, 30), (None, 1)])
    output = OutputFolder(spark, tmp_path / "out")
    assert output.read("preview").count() == 20
    assert [field["name"] for field in output.journal("schema").latest()["fields"]] == [
        *FIELDS
    ]


@pytest.mark.parametrize("max_listed", [0, 9], ids=["joined", "listed"])
def test_ingests_files_exactly_once_after_failure(
    spark, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(ingest, "_MAX_LISTED_FILES", max_listed)
    input_dir = tmp_path / "inbox"
    output = OutputFolder(spark, tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join([HEADER, VALID_LINE, VALID_LINE, "1;NaN;x"])
    )
    (input_dir / "b 2.csv").write_text(HEADER)
    ingest.ingest_exports(spark, input_dir, output.path)

    (input_dir / "c.csv").write_text("\n".join([HEADER, VALID_LINE[:-1]]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "_account", lambda *tables: 1 / 0)
        ingest.ingest_exports(spark, input_dir, output.path)

    (input_dir / "d.csv").write_text("\n".join([HEADER, "oops"]))
    for _ in range(2):
        load_summary = ingest.ingest_exports(spark, input_dir, output.path)
        assert [
            tuple(row[1:]) for row in load_summary.orderBy("file_id").collect()
        ] == [
            (3, 2, 1, 0),
            (0, 0, 0, 0),
            (1, 1, 0, 1),
            (1, 0, 1, 0),
        ]
        assert_rows_equal(
            output.read("accepted").select("quality"), [(5,), (5,), (None,)]
        )
        assert_rows_equal(
            output.read("quarantine").drop("file_id"),
            [("1;NaN;x", "volatile_acidity"), ("oops", "fixed_acidity")],
        )
