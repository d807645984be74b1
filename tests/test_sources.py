"""Tests for parsing lines, cells, documents and values. All malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kithspark.functions import values
from kithspark.plans.small import create_small_df
from kithspark.sources import cells, documents, lines, tables
from tests.helpers import as_multiset, make_lines_df, collect_as_dict, write_text_files


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_small_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return collect_as_dict(df.select("value", column_fn(F.col("value"))))


def test_read_lines_splits_on_any_line_ending(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b'one\r\ntwo\rthree\n\n"four\n')
    assert [row.line for row in lines.read_lines(spark, str(tmp_path)).collect()] == [
        *("one", "two", "three", "", '"four')
    ]


def test_count_lines_report_first_applicable_fault(spark):
    faults = {
        "": "blank",
        " ": "no_tab",
        "\tx": "bad_phrase",
        "a  b\t1": "bad_phrase",
        "a \t1": "bad_phrase",
    }
    faults |= {
        "a\t": "bad_count",
        "a\t-1": "bad_count",
        "a\t" + "1" * 13: "bad_count",
        '"A\t0\tx': None,
    }
    assert (
        collect_as_dict(
            lines.parse_count_lines(make_lines_df(spark, *faults)).select(
                "line", "fault"
            )
        )
        == faults
    )


def test_duplicate_phrase_counts_sum_without_32_bit_overflow(spark):
    counts_df = lines.aggregate_phrase_counts(
        make_lines_df(spark, "a\t2147483647", "a\t2", "A\t007", "a\tx")
    )
    assert collect_as_dict(counts_df) == {"a": 2**31 + 1, "A": 7}


def test_edge_ids_are_kept_verbatim_unless_parsed_as_numbers(spark):
    raw_df = make_lines_df(spark, "01\t7\textra", "1\t7 ", "1\t", "17")
    assert as_multiset(
        lines.extract_text_edges(raw_df).select("follower", "followee")
    ) == as_multiset([("01", "7"), ("1", "7 ")])
    assert as_multiset(
        lines.parse_numeric_edge_lines(raw_df).select("follower", "followee", "fault")
    ) == as_multiset(
        [
            (1, 7, None),
            (None, None, "bad_id"),
            (None, None, "bad_id"),
            (None, None, "no_tab"),
        ]
    )


def test_deleted_or_invalid_cell_does_not_fall_back_to_older_version(spark):
    old_ts = datetime(2025, 1, 1)
    new_ts = datetime(2025, 1, 2)
    latest_values = {
        "deleted": None,
        "garbled": b"\xff",
        "emptied": b"",
        "renamed": "é".encode(),
    }
    rows = [(key, "data", "name", b"old", old_ts) for key in latest_values]
    rows += [
        (key, "data", "name", value, new_ts) for key, value in latest_values.items()
    ]
    rows += [("deleted", "meta", "name", b"other family", datetime(2025, 1, 3))]
    profiles_df = cells.stored_profiles(
        create_small_df(spark, rows, tables.SCHEMAS["profile_cells"])
    )
    assert as_multiset(profiles_df) == as_multiset(
        [("emptied", "", None), ("renamed", "é", None)]
    )


def test_document_must_be_exactly_one_complete_json_object(spark):
    valid = [
        "{}",
        ' {"a":[1,{"b":null}]}\n',
        '{"content":1,"content":"x"}',
        '{"_mark":5,"_corrupt":"x"}',
    ]
    valid += [
        '{"comments":[{"uid":1,"uid":2}]}',
        '{"content":{"a":1,"a":2},"image":[{"a":1,"a":2}]}',
    ]
    invalid = [
        "",
        "null",
        "[]",
        "[{}]",
        '"x"',
        "7",
        "{",
        '{"a":[1,',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
    ]
    invalid += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\n"}',
        '{"comments":[1,,2]}',
        '{}],"_items":[{},{}',
    ]
    parsed_df = documents.parse_documents(
        create_small_df(spark, [(doc,) for doc in valid + invalid], "doc string")
    )
    assert collect_as_dict(parsed_df.selectExpr("doc", "fault IS NULL")) == {
        doc: doc in valid for doc in valid + invalid
    }


def test_document_fields_with_wrong_type_are_ignored(spark):
    docs = [
        (r'{"content":"a\né","image":3,"comments":[1,null]}',),
        ('{"content":[],"comments":"[1]"}',),
    ]
    parsed_df = documents.parse_documents(create_small_df(spark, docs, "doc string"))
    assert as_multiset(parsed_df.drop("doc")) == as_multiset(
        [("a\né", None, 2, None), (None, None, 0, None)]
    )


def test_parses_documents_with_json_like_strings_and_duplicate_keys(spark):
    docs = [
        ('{"content":"[1]","image":"-1","comments":[{"uid":1,"uid":2}]}',),
        ('{"image":{"a":1,"a":2}}',),
    ]
    parsed_df = documents.parse_documents(create_small_df(spark, docs, "doc string"))
    assert as_multiset(parsed_df.drop("doc")) == as_multiset(
        [("[1]", "-1", 1, None), (None, None, 0, None)]
    )


def test_post_export_preserves_raw_documents(spark, tmp_path):
    doc = '{"pid":1,"uid":2,"timestamp":"2025-01-01 00:00:00","app":{"v":1}}'
    posts_df = documents.read_post_export(
        spark, write_text_files(tmp_path, export=[doc, "", "[]"])
    )
    assert posts_df.dtypes == spark.createDataFrame([], tables.SCHEMAS["posts"]).dtypes
    expected = [(1, 2, "2025-01-01 00:00:00", doc), (None, None, None, "[]")]
    assert as_multiset(posts_df.drop("arrived_at")) == as_multiset(expected)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_reads_tables_from_non_parquet_formats(spark, tmp_path, file_format):
    rows = [(1, "made-up password", "Ann", None)]
    create_small_df(spark, rows, tables.SCHEMAS["accounts"]).write.save(
        str(tmp_path / "a"), file_format
    )
    assert as_multiset(
        tables.read_files(spark, str(tmp_path / "a"), "accounts", file_format)
    ) == as_multiset(rows)


def test_rejects_source_with_schema_mismatch(spark, tmp_path):
    create_small_df(
        spark, [("1", "Ann")], "user_id string, user_name string"
    ).write.parquet(str(tmp_path / "a"))
    with pytest.raises(
        tables.SchemaMismatchError, match="user_id is string.*url is missing"
    ):
        tables.read_with_schema_check(
            spark, "accounts", "parquet", path=str(tmp_path / "a")
        )


def test_load_stream_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tables.load_stream(spark, str(tmp_path), "posts")


def test_lenient_and_exact_id_parsing(spark):
    lenient = {
        "7": 7,
        "07": 7,
        "+7": 7,
        "-7": -7,
        "-0": 0,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    lenient |= dict.fromkeys(
        ["", " 7", "7\n", "7.0", "1e3", "٧", "+", str(2**63), None]
    )
    assert evaluate(spark, values.integer_id, lenient) == lenient
    exact = {
        text: number if str(number) == text else None
        for text, number in lenient.items()
    }
    assert evaluate(spark, values.exact_id, exact) == exact


def test_strict_timestamp_parsing(spark):
    timestamps = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    timestamps |= dict.fromkeys(
        ["2025-02-29 00:00:00", "2025-01-01 23:59:60", "2025-01-01T00:00:00", "2025"]
    )
    assert evaluate(spark, values.exact_time, timestamps) == timestamps


def test_probabilities_use_shortest_round_trip_format(spark):
    expected = {
        1.0: "1.0",
        0.25: "0.25",
        0.001: "0.001",
        0.00025: "2.5E-4",
        0.0001: "1.0E-4",
    }
    assert evaluate(spark, values.probability_text, expected, "double") == expected
    numbers = {2.0**-n for n in range(63)} | {3 / n for n in range(3, 10**6, 997)}
    for number, text in evaluate(
        spark, values.probability_text, numbers, "double"
    ).items():
        assert Decimal(text) == Decimal(repr(number))
