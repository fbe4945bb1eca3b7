"""Test parsing of text input from users and data providers. All files and URLs are synthetic."""

import csv
import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from lotfolio.functions.text import money_text, parse_decimal, parse_timestamp, strip
from lotfolio.runtime import GROUP_ROWS_KEY
from lotfolio.sources.csv_files import CsvFormat
from lotfolio.sources.json_files import read_objects
from lotfolio.sources.mapping_files import (
    load_company_urls,
    load_ticker_map,
    read_company_urls,
    read_ticker_map,
)
from tests.tables import make_dataframe, collect_sorted


def assert_converts(spark, convert, expected: dict, data_type: str = "string") -> None:
    df = make_dataframe(
        spark, {"value": data_type}, [{"value": value} for value in expected]
    ).repartition(1)
    assert (
        dict(collect_sorted(df.withColumn("result", convert(col("value"))))) == expected
    )


def make_file_rows(spark, input_dir):
    """Build a DataFrame with one row per file in the directory, ordered by file name."""
    files = enumerate(sorted(Path(input_dir).iterdir()))
    rows = [
        {"file_id": n, "file_name": file.name, "file_text": file.read_bytes().decode()}
        for n, file in files
    ]
    return make_dataframe(spark, "mapping_files", rows)


def test_strip_removes_only_unicode_whitespace(spark):
    assert_converts(
        spark,
        strip,
        {
            "\t\xa0a b\u3000\r\n": "a b",
            " ": "",
            "\u200ba\x1f": "\u200ba\x1f",
            None: None,
        },
    )


def test_parse_decimal_handles_any_magnitude_without_error(spark):
    valid = {
        ".5": "0.5",
        "8.": "8",
        "+2.5E-1": "0.25",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
    }
    valid |= {
        "0e50": "0",
        "1e-999999999": "0",
        "1e-99999999999": "0",
        "0" * 60 + "1." + "0" * 60: "1",
    }
    invalid = [
        "1e12",
        "1e999999999999",
        "1,5",
        "NaN",
        "Infinity",
        "5d",
        "0x10",
        "1 000",
        "-",
        "",
    ]
    assert_converts(
        spark,
        parse_decimal,
        {text: Decimal(n) for text, n in valid.items()} | dict.fromkeys(invalid),
    )


def test_parse_timestamp_accepts_only_valid_dates_and_times(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-01-05 23:59:59": datetime(2024, 1, 5, 23, 59, 59),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-01-05 23:59:60",
        "2024-01-05 10:00",
        "2024",
        "05/01/2024",
        "now",
    ]
    assert_converts(spark, parse_timestamp, valid | dict.fromkeys(invalid))


def test_money_text_uses_thousands_separators_and_two_decimals(spark):
    assert_converts(
        spark,
        money_text,
        {-1234.5: "-1,234.50", 0.0: "0.00", 1e9 + 0.126: "1,000,000,000.13"},
        "double",
    )


@pytest.mark.parametrize(
    "read", [read_company_urls, lambda *args: load_company_urls(make_file_rows(*args))]
)
def test_loads_company_urls_from_csv_files(spark, tmp_path, read):
    lines = [
        "Empresa;Enlace",
        " Acme ; https://example.com/a1",
        " Bolt ; https://example.com/b",
        "Acme;https://example.com/a2",
        '"Crux; ""X"" SA";https://example.com/c',
        "Dune;",
        '"Two\nlines";https://example.com/"t"',
    ]
    (tmp_path / "2.csv").write_text("\n".join(lines))
    (tmp_path / "1.csv").write_text("a;b\nDune;https://example.com/superseded")
    (tmp_path / "3.csv").write_text("a;b\nAcme;x\nBolt;y;z")
    (tmp_path / "4.csv").write_text("name\nAcme")
    urls, rejected = read(spark, str(tmp_path))

    assert collect_sorted(urls, "company", "url") == [
        ("Acme", "https://example.com/a2"),
        ("Bolt", "https://example.com/b"),
        ('Crux; "X" SA', "https://example.com/c"),
        ("Dune", None),
        ("Two\nlines", 'https://example.com/"t"'),
    ]
    assert collect_sorted(rejected, "file_name", "reason") == [
        ("3.csv", "a line has more than two fields"),
        ("4.csv", "header is not two fields wide"),
    ]


def test_long_fields_and_lines_are_not_truncated(spark):
    name = 'a"b;' * 50_000
    texts = ['h;h\n"' + name.replace('"', '""') + '";url', "h;h\n" + "x;" * 100_000]
    files = [
        {"file_id": file_id, "file_name": "f.csv", "file_text": text}
        for file_id, text in enumerate(texts)
    ]
    urls, rejected = load_company_urls(make_dataframe(spark, "mapping_files", files))
    assert collect_sorted(urls) == [(name, "url", 0)] and collect_sorted(
        rejected, "file_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    "read", [read_ticker_map, lambda *args: load_ticker_map(make_file_rows(*args))]
)
def test_duplicate_json_keys_keep_last_value(spark, tmp_path, read):
    (tmp_path / "a.json").write_text(
        '{"Acme S.A.": "ACM", "Bolt": "OLD",\n"Bolt": "BLT"}'
    )
    (tmp_path / "b.json").write_text('[{"Bolt": "IN AN ARRAY"}]')
    (tmp_path / "c.json").write_text('{"Bolt": "CUT OFF"')
    mapping, rejected = read(spark, str(tmp_path))
    assert collect_sorted(mapping, "asset", "ticker") == [
        ("Acme S.A.", "ACM"),
        ("Bolt", "BLT"),
    ]
    assert collect_sorted(rejected, "file_name", "reason") == [
        ("b.json", "not a JSON object"),
        ("c.json", "not valid JSON"),
    ]


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    session.conf.set("spark.sql.files.openCostInBytes", "100")
    session.conf.set(GROUP_ROWS_KEY, "500")
    return session


def test_large_csv_is_parsed_in_parallel_and_validated_per_file(splitting, tmp_path):
    lines = [f"Firm {i % 7};https://example.com/{i}" for i in range(3000)]
    (tmp_path / "1.csv").write_text("\r\n".join(["\ufeffa;b", *lines]))
    (tmp_path / "2.csv").write_text(
        "\n".join(["a;b", *["Firm 0;later"] * 2000, "x;y;z", *["Firm 1;later"] * 900])
    )
    assert (
        CsvFormat(";")
        .read(splitting, str(tmp_path))
        .records.select("position.block")
        .distinct()
        .count()
        > 10
    )
    urls, rejected = read_company_urls(splitting, str(tmp_path))
    assert collect_sorted(urls, "company", "url") == sorted(
        tuple(line.split(";")) for line in lines[-7:]
    )
    assert collect_sorted(rejected, "file_name", "reason") == [
        ("2.csv", "a line has more than two fields")
    ]


def test_multiline_csv_records_are_reassembled_across_input_splits(splitting, tmp_path):
    rng = Random(0)
    rows = [
        ["".join(rng.choices(['"', ",", "\n", "\r\n", "ab", "é"], k=5)) for _ in "abc"]
        for _ in range(1200)
    ]
    with (tmp_path / "quotes + breaks.csv").open("w", newline="") as file:
        csv.writer(file).writerows(rows)
        file.write('5" disk,x\n"never closed,y\nlast,z')
    records = CsvFormat(",").read(splitting, str(tmp_path)).records.orderBy("position")
    fields = [
        row[0] for row in records.select(CsvFormat(",").fields_of("record")).collect()
    ]
    assert fields == [*rows, ['5" disk', "x"], ['"never closed', "y"], ["last", "z"]]


def random_special_text(rng: Random) -> str:
    return "".join(
        rng.choices(
            ['"', "\\", ",", "{", "}", "[", "]", ":", "\n", "ab", "é"],
            k=rng.randrange(7),
        )
    )


def test_single_line_json_is_parsed_in_parallel_and_validated_per_file(
    splitting, tmp_path
):
    rng = Random(1)
    pairs = [
        (random_special_text(rng), rng.choice([None, random_special_text(rng)]))
        for _ in range(6000)
    ]
    members = [
        json.dumps(dict([pair]), ensure_ascii=rng.random() < 0.5)[1:-1]
        for pair in pairs
    ]
    (tmp_path / "9.json").write_text("{" + ",".join(members) + "}")
    (tmp_path / "10.json").write_text('{"ab": "LAST"}')
    (tmp_path / "11.json").write_text(
        "{" + ",".join([*members[:700], '"no value"', *members[:700]]) + "}"
    )
    assert (tmp_path / "9.json").stat().st_size > 10 * int(
        splitting.conf.get("spark.sql.files.maxPartitionBytes")
    )

    parsed_members = read_objects(splitting, str(tmp_path)).members.filter(
        col("location").endswith("/9.json")
    )
    assert [
        (row.key, row.value) for row in parsed_members.orderBy("position").collect()
    ] == pairs
    mapping, rejected = read_ticker_map(splitting, str(tmp_path))
    assert dict(mapping.select("asset", "ticker").collect()) == dict(pairs) | {
        "ab": "LAST"
    }
    assert collect_sorted(rejected, "file_name", "reason") == [
        ("11.json", "not valid JSON")
    ]


def plain_verdict(text: str) -> str | None:
    try:
        return None if isinstance(json.loads(text), dict) else "not a JSON object"
    except ValueError:
        return "not valid JSON" if text.strip() else "empty file"


def test_malformed_json_validation_matches_stdlib_parser(spark, tmp_path):
    rng = Random(2)
    texts = [
        "",
        " \n",
        ",",
        "{}",
        " { } \n",
        "{,}",
        "[]",
        "[1,]",
        "[1,2]",
        '"a,b"',
        "null",
        "1,2",
        "{},{}",
        "{}{}",
    ]
    texts += [
        '{"a":"b"},',
        '{"a":"b",}',
        '{,"a":"b"}',
        '{"a":"b",,"c":"d"}',
        '{"a":"b","c":"d"]',
        '\ufeff{"a":"b"}',
    ]
    texts += [
        '{"a":{"b":[1,2],"c":"}"},"d":"e"}',
        '{"a":"b"}{"c":"d","e":"f"}',
        '{"a\\,":"b"}',
        "{'a':'b'}",
        "}{,}{",
    ]
    # Fuzz valid JSON objects by mutating each at one random position.
    for _ in range(100):
        text = json.dumps(
            {random_special_text(rng): random_special_text(rng) for _ in "abc"},
            indent=rng.choice([None, 1]),
        )
        offset = rng.randrange(len(text))
        texts.append(
            text[:offset]
            + rng.choice(["", *'",\\{}[]'])
            + text[offset + rng.randrange(2) :]
        )
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id:03}.json").write_text(text)

    split_result = read_ticker_map(spark, str(tmp_path))
    whole_file_result = load_ticker_map(make_file_rows(spark, tmp_path))
    expected = [
        (f"{file_id:03}.json", reason)
        for file_id, reason in enumerate(map(plain_verdict, texts))
        if reason
    ]
    assert (
        collect_sorted(split_result.refused, "file_name", "reason")
        == collect_sorted(whole_file_result.refused, "file_name", "reason")
        == expected
    )
    assert (
        collect_sorted(split_result.entries, "asset", "ticker")
        == collect_sorted(whole_file_result.entries, "asset", "ticker")
        != []
    )


def test_directory_without_json_files_returns_no_tickers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a;b")
    assert [df.collect() for df in read_ticker_map(spark, str(tmp_path))] == [[], []]
