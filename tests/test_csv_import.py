"""Tests for parallel CSV parsing, schema inference and import. All input files are synthetic."""

import csv
import gzip
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from seatcast.cli import main
from seatcast.jobs.csv_import import import_csv
from seatcast.sources import csv_records
from seatcast.sources.csv_records import CsvError, read_as_strings
from seatcast.sources.csv_types import read_columns, read_with_inferred_schema
from tests.comparing import assert_same_rows


@pytest.fixture
def file_of(tmp_path):
    def write_file(content: str, name: str = "own.csv") -> str:
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path / name)

    return write_file


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_csv_is_read_across_partitions(
    spark, tmp_path, small_splits, line_end
):
    rng = random.Random(0)

    def random_field() -> str:
        return "".join(rng.choices(' \t,""\'\\\n\r#é新😀;a', k=rng.randrange(7)))

    rows = [[random_field(), random_field(), random_field()] for _ in range(1500)]
    rows[700][1] = 'a "field" that spans splits,\r\n' * 300
    with open(tmp_path / "own.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [["a", "two\nlines", "c.`d"], *rows]
        )
    df = read_as_strings(spark, str(tmp_path / "own.csv"), chunk_bytes=200)
    assert df.columns == ["a", "two\nlines", "c.`d"]
    actual = df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in actual], [[value or None for value in row] for row in rows]
    )
    assert len({row.task for row in actual}) > 10


def test_quotes_in_unquoted_fields_are_literal(spark, file_of, small_splits):
    rng = random.Random(1)

    def random_field() -> str:
        if rng.random() < 0.5:
            return "5" + "".join(rng.choices('"" é', k=rng.randrange(4)))
        return (
            '"'
            + "".join(rng.choices(['""', "\n", "\n", ",", "x"], k=rng.randrange(6)))
            + '"'
        )

    content = "a,b,c\n" + "".join(
        f"{random_field()},{random_field()},{random_field()}\n" for _ in range(4000)
    )
    _, *expected = csv.reader(io.StringIO(content), strict=True)
    df = read_as_strings(spark, file_of(content), chunk_bytes=150)
    assert_same_rows(df, [[value or None for value in row] for row in expected])


def test_handles_short_records_blank_lines_and_empty_or_duplicate_column_names(
    spark, file_of
):
    df = read_as_strings(spark, file_of(',id,ID\n1\n\n,id,ID\n \n5" x 7",\\,""\n,,'))
    assert df.columns == ["_c0", "id", "ID_c2"]
    expected = [
        ("1", None, None),
        (None, "id", "ID"),
        (" ", None, None),
        ('5" x 7"', "\\", None),
    ]
    assert_same_rows(df, [*expected, (None, None, None)])
    assert_same_rows(
        read_as_strings(spark, file_of('only\na\n\n""\n')), [("a",), (None,), (None,)]
    )


def test_directory_is_read_as_one_table_only_if_headers_match(spark, tmp_path, file_of):
    file_of('a,b\n1,"x\ny"\n', "first part.csv")
    file_of("", "nothing.csv")
    (tmp_path / "second.csv.gz").write_bytes(gzip.compress(b"a,b\r\n2,z\r\n"))
    assert_same_rows(read_as_strings(spark, str(tmp_path)), [("1", "x\ny"), ("2", "z")])
    file_of("b,a\n3,4\n", "third.csv")
    with pytest.raises(CsvError, match="third.csv"):
        read_as_strings(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ('a,b\n1,"open\n2,x\n', "has a quote that is not closed"),
        ("a,b\n1,2\n1,2,\n", "has a record with more than 2 fields"),
        ('a,b\n"5" nail,1\n"7" nail\n', "has a record .* or a misplaced quote"),
        ("", "does not start with a header"),
    ],
)
def test_malformed_csv_raises_with_file_name_and_writes_no_output(
    spark, tmp_path, file_of, content, problem
):
    with pytest.raises(Exception, match=f"own.csv {problem}"):
        import_csv(spark, file_of(content), f"{tmp_path}/out")
    assert not (tmp_path / "out/own.parquet").exists()


def test_rejects_quoted_field_exceeding_max_field_bytes(
    spark, file_of, small_splits, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_FIELD_BYTES", 5000)
    with pytest.raises(CsvError, match="not closed"):
        read_as_strings(spark, file_of('a\n"\n' + "plain\n" * 3000 + '"\n'))


def test_inferred_type_must_match_every_raw_value(spark, file_of):
    columns = {
        "signed": (
            "bigint",
            ["+07", "-9223372036854775808", "NaN"],
            [7, -(2**63), None],
        ),
        "too_large": ("double", ["1", "9223372036854775808", ""], [1, 2.0**63, None]),
        "decimal": ("double", [".5", "1.5e1", "2."], [0.5, 15, 2]),
        "endless": ("double", ["Infinity", "-Infinity", "3"], [math.inf, -math.inf, 3]),
        "truth": ("boolean", ["TRUE", "false", ""], [True, False, None]),
        "nothing": ("double", ["", "NaN", '""'], [None, None, None]),
        "words": ("string", ["NaN", "nan", "null"], [None, "nan", "null"]),
    }
    string_columns = {
        "grade": ["1", "02", "3"],
        "padded": ["1", " 2", "3"],
        "suffixed": ["1", "12d", "3"],
        "mixed": ["1", "true", "0"],
        "foreign": ["1", "٢", "3"],
        "day": ["2024-04-10"] * 3,
    }
    columns |= {
        name: ("string", values, values) for name, values in string_columns.items()
    }
    dtypes, raw_values, parsed_values = zip(*columns.values())
    path = file_of("\n".join(map(",".join, [columns, *zip(*raw_values)])))
    df = read_with_inferred_schema(spark, path, always_text=["grade"])
    assert df.dtypes == list(zip(columns, dtypes))
    assert_same_rows(df, zip(*parsed_values))


def test_import_report_includes_last_record_and_matches_output_schema(
    spark, tmp_path, file_of, small_splits
):
    body = "9007199254740992,0,true,é😀,\n" * 1000 + "9007199254740993,-0.0,False,,\n"
    report_df = import_csv(
        spark, file_of(f"id,x,ok,note,none\n{body}"), f"{tmp_path}/out"
    )
    expected = [
        ("own", "id", "bigint", 1001, 0, 2, 2.0**53, 2.0**53, None),
        ("own", "x", "double", 1001, 0, 1, 0.0, 0.0, None),
        ("own", "ok", "boolean", 1001, 0, 2, None, None, None),
        ("own", "note", "string", 1001, 1, 1, None, None, 2000),
        ("own", "none", "double", 1001, 1001, 0, None, None, None),
    ]
    assert report_df.collect() == expected
    assert spark.read.parquet(f"{tmp_path}/out/own.parquet").dtypes == [
        r[1:3] for r in expected
    ]


def test_cli_imports_header_only_file(spark, tmp_path, file_of, capsys):
    main(["import-csv", file_of("grade,x\n"), "--output", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out/own.parquet")
    assert (
        output_df.dtypes == [("grade", "string"), ("x", "double")]
        and output_df.isEmpty()
    )
    assert "|own      |x          |double       |0 " in capsys.readouterr().out


def test_fractional_value_in_integer_column_raises(spark, file_of):
    df = read_columns(
        spark, file_of("id,yield\n07,1.0\n08,\n09,0.9\n"), {"yield": "int"}
    )
    with pytest.raises(
        Exception, match="own.csv: yield must be of type int, but holds 0.9"
    ):
        df.collect()
    column_types = {"yield": "int", "id": "string"}
    df = read_columns(spark, file_of("id,yield\n07,1.0\n08,\n"), column_types)
    assert_same_rows(df, [(1, "07"), (None, "08")])
