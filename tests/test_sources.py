"""Test reading CSV files, monthly extracts and district layers. All file contents are synthetic."""

import json
import logging
import random
from collections import Counter

import pytest

from hearthline import settings
from hearthline.errors import MissingInputError
from hearthline.functions.csv_fields import split_record, nullify_null_tokens
from hearthline.operators.extract_audits import parse_lines, require_complete_extracts
from hearthline.operators.profiling import with_inferred_types
from hearthline.schema import LISTING, SOLD
from hearthline.sources.csv_files import read_csv, scan_fields
from hearthline.sources.csv_headers import read_csv_metadata
from hearthline.sources.extracts import (
    FeedConfig,
    find_extracts,
    month_range,
    read_extracts,
)
from tests.awkward_tables import csv_line
from tests.support import configured, get_physical_plan, table, collect_tuples

QUARTER_FEED = FeedConfig(month_range("202401", "202403"))


def write(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def with_max_partition_bytes(spark, block_bytes):
    return configured(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(block_bytes)} if block_bytes else {},
    )


def test_read_csv_handles_quoting_padding_null_tokens_and_ragged_records(
    spark, tmp_path, either_plan
):
    lines = [
        "",
        "a,b,c",
        '"x, ""y""", pad ,back\\',
        "",
        '"two\nlines","NA",#N/A',
        "short",
        "1,2,3,4",
        '5" pipe,"",é',
    ]
    input_dir = write(
        tmp_path, {"a+b [1]%.csv": "\N{ZERO WIDTH NO-BREAK SPACE}" + "\n".join(lines)}
    )
    df = read_csv(spark, f"{input_dir}/a+b [1]%.csv")
    assert df.columns == ["a", "b", "c"]
    assert set(collect_tuples(df)) == {
        ('x, "y"', " pad ", "back\\"),
        ("two\nlines", None, None),
        ("short", None, None),
        ("1", "2", "3"),
        ('5" pipe', None, "é"),
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("block_bytes", [None, 997])
def test_whole_file_and_block_reads_return_same_records(
    spark, tmp_path, line_end, block_bytes
):
    rng = random.Random(4)
    tokens = ["a", " ", '"', '""', ",", "\n", "\r\n", "\n\n", "\\", "é", "\0"]
    records = [
        [str(n), *("".join(rng.choices(tokens, k=size)) for size in (n % 6, n % 7))]
        for n in range(900)
    ]
    records[400][1] = f'a field of "many" blocks{line_end}' * 200
    input_dir = write(
        tmp_path,
        {"big.csv/part-0": line_end.join(["n,a,b", *map(csv_line, records), ""])},
    )
    with with_max_partition_bytes(spark, block_bytes):
        scanned_df = scan_fields(
            spark, read_csv_metadata(spark, f"{input_dir}/big.csv").parts
        )
        actual = sorted(collect_tuples(scanned_df, "load_order", "fields"))
    assert [fields for _, fields in actual] == [
        [text or None for text in record] for record in records
    ]
    assert (len({load_order.block for load_order, _ in actual}) > 10) == bool(
        block_bytes
    )


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
@pytest.mark.parametrize("block_bytes", [None, 23])
def test_malformed_quotes_and_mixed_line_endings_parse_consistently(
    spark, tmp_path, header_end, block_bytes
):
    expected = {
        '"Residential" ,k': ("Residential ", "k"),
        '"Big" house,"x" \r': ("Big house", "x "),
        'k,"Residential"\r': ("k", "Residential"),
        "k,Residential": ("k", "Residential"),
        '"kept\r\nbreak","kept\r"': ("kept\r\nbreak", "kept\r"),
    }
    lines = [f"{line}\n" for line in [*expected, "\r"]]
    lines_by_file = {
        "file.csv": lines,
        "parts.csv/0": lines[:2],
        "parts.csv/1": lines[2:],
    }
    input_dir = write(
        tmp_path,
        {
            name: "".join([f"a,b{header_end}", *file_lines])
            for name, file_lines in lines_by_file.items()
        },
    )
    with with_max_partition_bytes(spark, block_bytes):
        for name in ("file.csv", "parts.csv"):
            assert sorted(
                collect_tuples(read_csv(spark, f"{input_dir}/{name}"))
            ) == sorted(expected.values())
    lines_df = table(
        spark,
        "extract_lines",
        [{"file_id": 1, "line_text": line[:-1]} for line in lines],
    )
    files_df = table(
        spark, "extract_files", [{"file_id": 1, "header_line": f"a,b{header_end[:-1]}"}]
    )
    assert sorted(
        collect_tuples(parse_lines(lines_df, files_df, ["a", "b"]), "a", "b")
    ) == sorted(expected.values())


def test_read_csv_accepts_carriage_return_line_endings(spark, tmp_path):
    input_dir = write(tmp_path, {"old.csv": 'a,b\r1,"two\rlines"\r3,4'})
    assert collect_tuples(read_csv(spark, f"{input_dir}/old.csv")) == [
        ("1", "two\rlines"),
        ("3", "4"),
    ]


@pytest.mark.parametrize("block_bytes", [None, 300])
@pytest.mark.parametrize(
    ("rest", "limit"), [("", "100000"), ("", "200"), ('closed at last"\n', "700")]
)
def test_unclosed_quote_raises_with_file_and_byte_offset(
    spark, tmp_path, block_bytes, rest, limit
):
    input_dir = write(
        tmp_path, {"open.csv": 'a,b\n1,"opened\n' + "2,swallowed\n" * 80 + rest}
    )
    with with_max_partition_bytes(spark, block_bytes), configured(
        spark, {settings.MAX_RECORD_BYTES: limit}
    ):
        with pytest.raises(
            Exception, match="open.csv: a quote .*after byte 0 is not closed"
        ):
            read_csv(spark, f"{input_dir}/open.csv").collect()


def test_only_block_boundary_fragments_are_shuffled(spark, tmp_path, capsys):
    input_dir = write(tmp_path, {"big.csv": "a\n" + '"two\nlines"\n' * 200})
    with with_max_partition_bytes(spark, 500):
        df = read_csv(spark, f"{input_dir}/big.csv")
        assert collect_tuples(df) == [("two\nlines",)] * 200
        assert (
            " Exchange "
            not in get_physical_plan(df, capsys).partition("Scan ExistingRDD")[0]
        )


def test_block_boundaries_are_stable_with_mixed_part_sizes_and_changed_parallelism(
    spark, tmp_path
):
    parts = {
        f"mixed.csv/{part_index}": "a\n" + '"two\nlines"\n' * (3 if part_index else 900)
        for part_index in range(9)
    }
    with configured(spark, {"spark.sql.files.openCostInBytes": "200"}):
        df = read_csv(spark, f"{write(tmp_path, parts)}/mixed.csv")
        with configured(spark, {"spark.sql.files.minPartitionNum": "37"}):
            assert collect_tuples(df) == [("two\nlines",)] * 924


@pytest.mark.parametrize("block_bytes", [None, 500])
def test_read_csv_plan_has_no_joins_or_per_field_expressions(
    spark, tmp_path, capsys, block_bytes
):
    input_dir = write(
        tmp_path,
        {"a.csv/0": "a,b\n" + '"x, ""y""",NA\n' * 90, "a.csv/1": "c,a\n1,2\n3\n"},
    )
    with with_max_partition_bytes(spark, block_bytes):
        df = read_csv(spark, f"{input_dir}/a.csv")
        assert Counter(collect_tuples(df)) == {
            ('x, "y"', None, None): 90,
            ("2", None, "1"): 1,
            (None, None, "3"): 1,
        }
        plan = get_physical_plan(df, capsys).partition("Scan ")[0]
    assert [
        operator
        for operator in ("regexp", "RLIKE", "lambdafunction", "Join")
        if operator in plan
    ] == []


@pytest.mark.parametrize("block_bytes", [None, 997])
def test_scan_fields_matches_split_record(spark, tmp_path, block_bytes):
    rng = random.Random(7)

    def generate_field():
        quoted = "".join(
            rng.choices(["a", '""', ",", "\n", "\r\n", "é", "NA"], k=rng.randrange(4))
        )
        return rng.choice(["", f'"{quoted}"']) + rng.choice(
            ["", "", "null", " ", '5"', 'x""', 'é"""y"']
        )

    lines = [
        ",".join([str(n), *(generate_field() for _ in range(n % 6))])
        for n in range(900)
    ]
    lines_df = spark.createDataFrame([(line,) for line in lines], "text string")
    expected = [
        row[0]
        for row in lines_df.select(nullify_null_tokens(split_record("text"))).collect()
    ]
    input_dir = write(tmp_path, {"odd.csv": "\n".join(["n,a,b", *lines])})
    with with_max_partition_bytes(spark, block_bytes), configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = collect_tuples(
            scan_fields(spark, read_csv_metadata(spark, f"{input_dir}/odd.csv").parts),
            "load_order",
            "fields",
        )
    assert [fields for _, fields in sorted(actual)] == expected


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    # Synthetic data mixing Latin-1 and UTF-8 text.
    (tmp_path / "latin.csv").write_bytes(
        b'a,b\nPe\xf1a,"caf\xe9, bar"\n\xc3\xa9,\xe9\n'
    )
    assert collect_tuples(read_csv(spark, f"{tmp_path}/latin.csv")) == [
        ("Pe�a", "caf�, bar"),
        ("é", "�"),
    ]


def test_each_part_file_is_parsed_with_its_own_header(spark, tmp_path):
    parts = {
        "0": "lat,lon,x,y\n34,-118,0,0\n",
        "1": "lon,lat,new,y,x\n-119,35,n,0,0\n",
        "_SUCCESS": "",
        "empty": "",
    }
    input_dir = write(
        tmp_path,
        {f"Sold202401_filled.csv/{name}": text for name, text in parts.items()},
    )
    expected = [("34", "-118", None), ("35", "-119", "n")]
    assert (
        sorted(
            collect_tuples(
                read_csv(spark, f"{input_dir}/Sold202401_filled.csv"),
                "lat",
                "lon",
                "new",
            )
        )
        == expected
    )
    df = read_extracts(spark, find_extracts(spark, input_dir, SOLD, QUARTER_FEED))
    assert sorted(collect_tuples(df, *df.columns[3:])) == expected


def test_duplicate_blank_and_quoted_headers_get_unique_column_names(spark, tmp_path):
    input_dir = write(
        tmp_path, {"h.csv": 'City,city,a,a,,"x,\ny",9" bar\n1,2,3,4,5,6,7\n'}
    )
    expected = {
        "City.1": "1",
        "city": "2",
        "a": "3",
        "a.1": "4",
        "unnamed": "5",
        "x,\ny": "6",
        '9" bar': "7",
    }
    assert read_csv(spark, f"{input_dir}/h.csv").first().asDict() == expected


def test_column_types_are_inferred_from_all_values(spark, tmp_path):
    input_dir = write(
        tmp_path,
        {"t.csv": "whole,real,truth,mixed,void\n1,1,True,1,\n 2 ,2.5,false,x,NA\n"},
    )
    typed_df = with_inferred_types(read_csv(spark, f"{input_dir}/t.csv"))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert collect_tuples(typed_df) == [
        (1, 1.0, True, "1", None),
        (2, 2.5, False, "x", None),
    ]


def test_extracts_union_by_name_and_use_fallback_only_when_primary_is_missing(
    spark, tmp_path, caplog
):
    files = {
        "Sold202401.csv": "latitude,longitude\n34,-118\n34,-118\n",
        "Sold202401_filled.csv": "latitude,longitude,a,b\n0,0,0,0\n",
        "Sold202403_filled.csv": "longitude,added,latitude,b\r\n-119,new,35,x\r\n",
        "Sold202404.csv": "latitude\n99\n",
    }
    with caplog.at_level(logging.WARNING):
        df = read_extracts(
            spark, find_extracts(spark, write(tmp_path, files), SOLD, QUARTER_FEED)
        )
    assert "Sold202402.csv or Sold202402_filled.csv" in caplog.text
    assert df.columns[3:] == ["latitude", "longitude", "added"]
    assert collect_tuples(df.orderBy("load_order").drop("load_order")) == [
        ("202401", False, "34", "-118", None),
        ("202401", False, "34", "-118", None),
        ("202403", True, None, "-119", "new"),
    ]


def test_feed_supports_file_prefix_camel_case_headers_and_part_files(spark, tmp_path):
    header = "ClosePrice,PoolPrivateYN,MLSAreaMajor\n"
    files = {
        "Acme Sold202402.csv/part-0": f"{header}1,a,b\n",
        "Acme Sold202402.csv/part-1": f"{header}2,c,d\n",
    }
    feed = FeedConfig(QUARTER_FEED.months, file_prefix="Acme ", snake_case_headers=True)
    df = read_extracts(
        spark, find_extracts(spark, write(tmp_path, files), SOLD, feed)
    ).orderBy("load_order")
    assert collect_tuples(df, "close_price", "pool_private_yn", "mls_area_major") == [
        ("1", "a", "b"),
        ("2", "c", "d"),
    ]


def test_find_extracts_raises_when_listings_have_only_fallback_file(spark, tmp_path):
    input_dir = write(tmp_path, {"Listing202401_filled.csv": "a,b,c\n"})
    with pytest.raises(MissingInputError, match="No listing extract"):
        find_extracts(spark, input_dir, LISTING, QUARTER_FEED)


def test_completeness_check_reports_all_missing_files_and_columns(spark, tmp_path):
    files = {
        "Listing202401.csv": "Property_Type\n",
        "Listing202402.csv": "listing_contract_date,property_type\n",
    }
    extracts = find_extracts(spark, write(tmp_path, files), LISTING, QUARTER_FEED)
    expected_error = "no Listing202403.csv; Listing202401.csv lacks property_type, listing_contract_date$"
    with pytest.raises(MissingInputError, match=expected_error):
        require_complete_extracts(extracts, [LISTING], QUARTER_FEED)
    require_complete_extracts(extracts[1:], [LISTING], FeedConfig(("202402",)))
