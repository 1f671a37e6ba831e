"""Tests for reading extract files. The malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse import tables
from tallyhouse.functions import text
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.sources import extracts
from tallyhouse.sources.archive import ExtractArchive
from tallyhouse.sources.files import read_extract, write_delimited
from tallyhouse.sources.literal import create_dataframe
from tests.support import expected_row_multiset, make_table_df, collect_row_multiset

SNAPSHOT_HEADER = b"ON_DATE;Account_Rk;currency_rk;BALANCE_OUT"


def _apply_column_function(spark, column_fn, inputs):
    df = create_dataframe(spark, [(value,) for value in inputs], "value string")
    return dict(df.select("value", column_fn(col("value"))).collect())


def _write_and_read_extract(spark, tmp_path, extract, *lines, line_end=b"\n"):
    path = tmp_path / extract.file_name
    path.write_bytes(line_end.join(lines))
    return read_extract(spark, str(path), extract)


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "date",
            dict.fromkeys(
                ["2017-02-01", "1.2.2017", "01-02-2017", " 1-2-2017 "], date(2017, 2, 1)
            ),
            [
                "31/31/2017",
                "30.02.2018",
                "1.2-2017",
                "2017-2-1",
                "1.2.17",
                "0000-01-01",
                " ",
            ],
        ),
        (
            "bigint",
            {"+7": 7, " -007 ": -7, str(2**63 - 1): 2**63 - 1},
            ["7.0", "1e3", "7\t", "1 0", str(2**63), "\N{ARABIC-INDIC DIGIT ONE}", "-"],
        ),
        (
            MONEY_TYPE,
            {"5": 5, "0.000000005": Decimal("1e-8"), "-0.000000005": Decimal("-1e-8")},
            ["5.", ".5", "1e3", "NaN", "1,5", "999999999999999.999999995"],
        ),
    ],
)
def test_parse_value_enforces_strict_formats(spark, data_type, good, bad):
    parsed = _apply_column_function(
        spark, lambda value: text.parse_value(value, data_type), [*good, *bad]
    )
    assert parsed == good | dict.fromkeys(bad)


def test_split_fields_handles_quoting(spark):
    expected = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";" ""c"" ";""': ["a;b", ' "c" ', ""],
        'a"b; "c"': ['a"b', ' "c"'],
        '"' + 'x""' * 20_000 + '";y': ['x"' * 20_000, "y"],
        '"open;b': None,
        '"closed"early;b': None,
    }
    assert (
        _apply_column_function(
            spark, lambda line: text.split_fields(line, ";"), expected
        )
        == expected
    )


def test_codes_are_normalized_to_integer_strings(spark):
    expected = {
        "643.0": "643",
        "036": "36",
        "000": "0",
        "-0.5": "0",
        " -01 ": "-1",
        "9x1": None,
    }
    assert _apply_column_function(spark, text.normalize_code, expected) == expected


def test_rejected_lines_report_first_failing_check_and_column(spark, tmp_path):
    header = b"char_type;account_number;account_rk;currency_rk;currency_code;"
    parsed = _write_and_read_extract(
        spark,
        tmp_path,
        extracts.ACCOUNT_EXTRACT,
        header + b"data_actual_end_date;data_actual_date",
        b"A;1;1;1;810;1.1.2018",
        b"\xff;1;1;1;810;1.1.2018;1.1.2018",
        b"AB;;x;1;810;1.1.2018;never",
        b"AB;;;1;810;1.1.2018;1.1.2018",
        b"",
        b"AB;1;1;1;8100;1.1.2018;1.1.2018",
        "П;1;1;1;810;1.1.2018;1.1.2018".encode(),
    )
    assert sorted(
        parsed.bad().select("line_no", "reason", "column_name").collect()
    ) == [
        (2, "fields", None),
        (3, "fields", None),
        (4, "type", "data_actual_date"),
        (5, "missing", "account_rk"),
        (7, "length", "char_type"),
    ]
    assert (parsed.lines_read, parsed.lines_rejected) == (6, 5)
    assert parsed.bad().where("line_no = 3").first().raw_line.startswith(b"\xff;")


def test_currency_extract_is_decoded_and_cleaned(spark, tmp_path):
    parsed = _write_and_read_extract(
        spark,
        tmp_path,
        extracts.CURRENCY_EXTRACT,
        b"currency_rk;data_actual_date;currency_code;code_iso_char",
        b"1;1.1.2018;643.0;\x98",
        b"2;1.1.2018;036;X\x98",
        b"3;1.1.2018;;",
        b"4;1.1.2018;978;\x80",
        b"5;1.1.2018;\x98;A",
        b"6;1.1.2018;1;\x81",
    )
    codes_df = parsed.good().select("currency_rk", "currency_code", "code_iso_char")
    assert sorted(codes_df.collect()) == [
        (1, "643", "NoV"),
        (2, "36", "X\N{SMALL TILDE}"),
        (3, "-1", "NoV"),
        (4, "978", "\N{EURO SIGN}"),
    ]
    assert sorted(parsed.bad().select("line_no", "reason").collect()) == [
        (6, "type"),
        (7, "fields"),
    ]


def test_line_numbers_are_correct_across_splits_with_bom_and_crlf(spark, tmp_path):
    lines = [
        b"1.1.2018;%d;;" % line_no if line_no % 7 else b"" for line_no in range(2, 2000)
    ]
    header = "\N{BOM}".encode() + SNAPSHOT_HEADER
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        parsed = _write_and_read_extract(
            spark, tmp_path, extracts.SNAPSHOT_EXTRACT, header, *lines, line_end=b"\r\n"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    numbered_rows = sorted(parsed.good().select("line_no", "account_rk").collect())
    assert numbered_rows == [
        (line_no, line_no) for line_no in range(2, 2000) if line_no % 7
    ]


def test_archive_unpack_preserves_line_order_across_part_files(spark, tmp_path):
    extract = extracts.SNAPSHOT_EXTRACT
    data_rows = [
        (extract.file_name, 10 * n, b"1.1.2018;%d;;" % n) for n in range(500, 1, -1)
    ]
    lines_df = make_table_df(
        spark,
        tables.EXTRACT_LINES,
        [*data_rows, (extract.file_name, 5, SNAPSHOT_HEADER)],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ExtractArchive(lines_df, [extract]).unpack(str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / extract.file_name).glob("part-*"))) > 1
    parsed = read_extract(spark, str(tmp_path / extract.file_name), extract)
    assert parsed.lines_rejected == 0
    numbered_rows = sorted(parsed.good().select("line_no", "account_rk").collect())
    assert numbered_rows == [(line_no, line_no) for line_no in range(2, 501)]


def test_read_extract_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_extract(spark, str(tmp_path / "absent.csv"), extracts.DEAL_EXTRACT)


def test_delimited_round_trip_preserves_text_and_amounts(spark, tmp_path):
    fields = tables.Field("name", "string"), tables.Field("sum", MONEY_TYPE)
    table = tables.Table("dm", "sample", fields)
    rows = [
        (' a;"б" ', 0),
        (None, "0.00000001"),
        ("\\", "-999999999999999.99999999"),
        ("#", None),
    ]
    path = str(tmp_path / "export")
    write_delimited(make_table_df(spark, table, rows), path)
    parsed = read_extract(
        spark, path, extracts.build_positional_extract("export", table, ";")
    )
    assert collect_row_multiset(parsed.good().drop("line_no")) == expected_row_multiset(
        table, rows
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "note.txt").write_text("not an export")
    with pytest.raises(FileExistsError):
        write_delimited(spark.range(1), str(tmp_path))
    assert (tmp_path / "note.txt").exists()
