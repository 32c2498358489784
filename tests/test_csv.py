"""Tests for reading CSV files with per-file headers and for the landing folder jobs. All data is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
import re
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from rowproof import OutputFolder, read_csv, rules
from rowproof.functions import csv_text
from rowproof.jobs import csv_folders
from rowproof.sources import byte_ranges
from rowproof.sources.csv_files import CsvFiles
from rowproof.sources.filesystem import FileSystem
from rowproof.sources.scratch import get_scratch_root
from tests.support import create_df, physical_plan, collect_sorted_rows

COLUMNS = ["id", "name"]
RULES = [rules.completeness("filled", ["name"]), rules.uniqueness("key", ["id"])]
FILES = {
    "plain.csv": 'id,name\n1,Ann\n1,""\n',
    "sub/re ordered+é.csv": '\r\n  \r\nNAME,extra,Id,name\r\n"Stone, \\"B\\"",x,2,second\r\n \r\nshort\r\n',
    "header only.csv": "id,name",
    "prices.csv": "sku,price\n9,1.50,surplus\n",
    "empty.csv": "",
}


def _write_files(folder: Path, files: dict[str, str]) -> str:
    for name, body in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body.encode())
    return str(folder)


@pytest.fixture
def landing(tmp_path) -> str:
    return _write_files(tmp_path / "landing", FILES)


def _create_csv_upload(spark, body: str) -> CsvFiles:
    return CsvFiles.from_uploads(
        create_df(
            spark,
            "file_id bigint, file_path string, body string",
            (1, "in/a.csv", body),
        )
    )


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(*[st.text('a é,"\\\t', max_size=6)] * 3), max_size=20))
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL, doublequote=False, escapechar="\\"
    ).writerows([("a", "b", "c"), *records])
    actual = (
        _create_csv_upload(spark, buffer.getvalue())
        .records(["a", "b", "c"])
        .drop("file_id")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        tuple(field or None for field in record) for record in records
    ]


def _reference_split_fields(line: str) -> list[str]:
    fields, start = [], 0
    while start <= len(line):
        end = (line + ",").index(",", start)
        pos = start + 1
        if line[start:pos] == '"':
            while pos < len(line) and line[pos] != '"':
                pos += 2 if line[pos] == "\\" else 1
            end = pos + 1 if line[pos : pos + 2] in ('"', '",') else end
        raw, start = line[start:end], end + 1
        is_quoted = len(raw) > 1 and raw[0] == raw[-1] == '"'
        fields.append(re.sub(r'\\(["\\])', r"\1", raw[1:-1]) if is_quoted else raw)
    return fields


def test_field_splitting_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('é,"\\', repeat=length)
    ]
    df = create_df(spark, "line string", *[(line,) for line in lines])
    actual = (
        df.select("line", csv_text.fields(col("line")).alias("fields"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(actual["line"], actual["fields"])) == {
        line: _reference_split_fields(line) for line in lines
    }


def test_csv_dialect_matches_spark_reader(spark, tmp_path):
    body = 'a,b,c\n1,,""\n\n3\n4,5,6,7\r\n" x ", y ,"p,q"\n"say \\"hi\\"",NULL,NaN\n'
    body += "z" * 50_000 + ',"' + "w," * 50_000 + '"'
    native_df, dataset_name = read_csv(
        spark, _write_files(tmp_path, {"data.csv": body}) + "/data.csv"
    )
    assert dataset_name == "data.csv"
    assert collect_sorted_rows(
        _create_csv_upload(spark, body).records(["a", "b", "c"]), "a", "b", "c"
    ) == collect_sorted_rows(native_df)


def test_read_csv_allows_blank_and_duplicate_column_names_but_rejects_mismatched_headers(
    spark, tmp_path
):
    single_file_df, _ = read_csv(
        spark, _write_files(tmp_path / "one", {"a.csv": ",a,a\n0,1,2\n"})
    )
    assert collect_sorted_rows(single_file_df) == [("0", "1", "2")]
    mismatched_df, _ = read_csv(
        spark,
        _write_files(tmp_path / "two", {"a.csv": "a,b\n1,2\n", "b.csv": "b,a\n2,1\n"}),
    )
    with pytest.raises(Exception, match="header does not conform"):
        mismatched_df.collect()


def test_scan_matches_columns_by_name_and_adds_dataset_name(spark, landing, out):
    result_df = csv_folders.run_csv_scan(spark, landing, COLUMNS, "id", out)
    assert set(collect_sorted_rows(result_df, "dataset_name", *COLUMNS)) == {
        ("plain.csv", "1", "Ann"),
        ("plain.csv", "1", None),
        ("re ordered+é.csv", "2", 'Stone, "B"'),
        ("re ordered+é.csv", None, "short"),
    }


def test_splitting_large_file_across_partitions_preserves_rows(spark, landing):
    _write_files(
        Path(landing),
        {
            "large.csv": "\n \nname,id\r\n"
            + "".join(f"n{n},{n}\r\nname,id\n" for n in range(3000))
        },
    )
    expected = collect_sorted_rows(
        CsvFiles.from_folder(spark, landing).records(COLUMNS, "dataset_name")
    )
    split_df = CsvFiles.from_folder(spark, landing, split_bytes=8192).records(
        COLUMNS, "dataset_name"
    )
    assert collect_sorted_rows(split_df) == expected and len(expected) == 6000 + 5
    assert (
        split_df.where("dataset_name = 'large.csv'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )


@given(st.text("ab\r\n", max_size=40), st.integers(1, 12))
def test_byte_ranges_cover_each_line_exactly_once(text, size):
    data = text.encode()
    blocks = [
        b
        for start in range(0, len(data), size)
        for b in byte_ranges._iter_line_blocks(io.BytesIO(data), start, start + size)
    ]
    assert b"".join(blocks) == data and all(
        block.endswith(b"\n") for block in blocks[:-1]
    )


def test_split_and_compressed_files_match_spark_reader(spark, tmp_path):
    body = (
        "\ufeffid,name\r\n"
        + "".join(f'{n},"é漢, {"🙂" * (n % 50)}"\r\n' for n in range(300))
        + "300,"
        + "x" * 9000
    )
    folder = _write_files(
        tmp_path / "landing",
        {"plain.csv": body, "_SUCCESS": "", ".a.crc": "x", "_temporary/a.csv": body},
    )
    (Path(folder) / "packed.csv.gz").write_bytes(gzip.compress(body.encode()))
    result_df = CsvFiles.from_folder(spark, folder, split_bytes=4001).records(COLUMNS)
    assert (
        collect_sorted_rows(result_df, *COLUMNS)
        == collect_sorted_rows(spark.read.csv(folder, header=True))
        and result_df.count() == 602
    )


def test_list_files_matches_spark_file_paths(spark, landing):
    _write_files(Path(landing), {"a/b/c/100% #1.csv": "id", "day=1/x.csv": "id"})
    native_df = spark.read.format("binaryFile").load(landing, recursiveFileLookup=True)
    files_df = byte_ranges.list_files(spark, landing)
    assert collect_sorted_rows(files_df.where("file_size > 0")) == collect_sorted_rows(
        native_df, "_metadata.file_path", "length"
    )
    assert (
        files_df.count() == len(FILES) + 2
        and byte_ranges.list_files(spark, f"{landing}/plain.csv").count() == 1
    )
    with pytest.raises(FileNotFoundError):
        byte_ranges.list_files(spark, f"{landing}/nowhere")


@pytest.mark.parametrize(
    "pattern", ["*/2025-0[12]/*.csv", "{north,so?th}/2025-0[^2]", "*.csv", "*th/"]
)
def test_glob_selects_same_files_as_spark(spark, tmp_path, pattern):
    path_parts = product(
        ["north", "south", "far west"],
        ["2025-01", "2025-02", "2025-03"],
        ["a.csv", "b.txt", "late/c.csv"],
    )
    folder = _write_files(
        tmp_path,
        dict.fromkeys([*map("/".join, path_parts), "top.csv", "north/d.csv"], "id"),
    )
    path = f"{folder}/{pattern}"
    native_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    assert (
        collect_sorted_rows(byte_ranges.list_files(spark, path))
        == collect_sorted_rows(native_df, "_metadata.file_path", "length")
        != []
    )


def test_existing_path_is_literal_and_unmatched_glob_raises(spark, tmp_path):
    folder = _write_files(tmp_path, {"load[1]/a.csv": "id\n1", "load1/b.csv": "id\n2"})
    assert collect_sorted_rows(
        CsvFiles.from_folder(spark, f"{folder}/load[1]").records(["id"]), "id"
    ) == [("1",)]
    for pattern in ("load?/*.txt", "load?/b.csv/*", "nowhere/*"):
        with pytest.raises(FileNotFoundError):
            byte_ranges.list_files(spark, f"{folder}/{pattern}")


def test_folder_read_does_not_materialize_lines(spark, tmp_path):
    def get_scratch_bytes() -> int:
        return FileSystem(spark, get_scratch_root(spark)).size(get_scratch_root(spark))

    lines = "".join(
        f"{n},{random.Random(n).randbytes(50).hex()}\n" for n in range(20_000)
    )
    folder = _write_files(tmp_path / "landing", {"a.csv": "id,name\n" + lines})
    bytes_before = get_scratch_bytes()
    records_df = CsvFiles.from_folder(spark, folder, split_bytes=2**19).records(COLUMNS)
    assert records_df.count() == 20_000 and "Join" not in physical_plan(records_df)
    assert get_scratch_bytes() - bytes_before < len(lines) / 100


def test_content_hash_depends_only_on_bytes_at_any_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "HASHED_BYTES", 8)
    bodies = [
        "",
        "id\n1\n",
        "id\r\n1\r\n",
        "id\n1",
        "12345678",
        "123456789",
        "id,name\n1,é漢🙂\n" * 3,
    ]
    files_df = byte_ranges.list_files(
        spark,
        _write_files(tmp_path / "landing", {str(n): b for n, b in enumerate(bodies)}),
    )
    file_hashes = [
        digest
        for _, digest in collect_sorted_rows(
            byte_ranges.compute_content_hashes(files_df, 3)
        )
    ]
    upload_hashes_df = create_df(
        spark, "body string", *[(body,) for body in bodies]
    ).select(byte_ranges.content_hash(col("body")))
    assert file_hashes == [digest for (digest,) in upload_hashes_df.collect()] and len(
        set(file_hashes)
    ) == len(bodies)


def test_folder_audit_resumes_without_duplicating_output(
    spark, landing, out, monkeypatch
):
    def run_folder_audit():
        return csv_folders.run_csv_folder_audit(
            spark, landing, COLUMNS, "id", RULES, out, files_per_release=2
        )

    original_summarize = csv_folders.summarize
    calls = []

    def interrupt_second_release(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return original_summarize(*args, **kwargs)

    monkeypatch.setattr(csv_folders, "summarize", interrupt_second_release)
    with pytest.raises(KeyboardInterrupt):
        run_folder_audit()
    assert len(OutputFolder(spark, out).releases) == 1
    _write_files(Path(landing), {"f later.csv": "id,name\n7,Gus\n"})
    run_folder_audit()
    summary = run_folder_audit().where("rule_id = 'key'")

    assert collect_sorted_rows(
        summary, "dataset_name", "total_rows", "failure_count", "passed"
    ) == [
        ("f later.csv", 1, 0, True),
        ("header only.csv", 0, 0, None),
        ("plain.csv", 2, 1, False),
        ("re ordered+é.csv", 2, 0, True),
    ]
    output = OutputFolder(spark, out)
    assert output.appended("audit").count() == 5
    assert collect_sorted_rows(output.appended("quarantine"), "dataset_name") == [
        ("empty.csv",),
        ("prices.csv",),
    ]


def test_auto_audit_writes_rules_and_violations_per_file(spark, tmp_path, out):
    valid_lines = "".join(
        f"{n},user{n}@mail.example,100-555-010{n}\n" for n in range(9)
    )
    folder = _write_files(
        tmp_path / "landing",
        {"a.csv": f"Order_ID,mail,Work Phone\n{valid_lines}1,n/a,\n", "b.csv": "x\n"},
    )
    summary = csv_folders.run_csv_auto_audit(spark, folder, out)
    assert collect_sorted_rows(
        summary.where("failure_count > 0"), "column_name", "rule_name"
    ) == [
        ("Order_ID", "uniqueness"),
        ("Work Phone", "completeness"),
        ("mail", "email"),
    ]
    output = OutputFolder(spark, out)
    assert (output.current("profile").count(), output.current("rules").count()) == (
        4,
        summary.count(),
    )
    violations = collect_sorted_rows(output.current("violations"), "line", "rule_name")
    assert violations == [("1,n/a,", "completeness"), ("1,n/a,", "email")]


def test_lines_with_wrong_field_count_are_quarantined_with_raw_text(spark, out):
    csv_folders.run_layout_check(
        _create_csv_upload(spark, 'id,name\n1\n2,"a,b"\n3,c,\n'), COLUMNS, out
    )
    assert collect_sorted_rows(
        OutputFolder(spark, out).current("quarantine"), "file_id", "line"
    ) == [(1, "1"), (1, "3,c,")]


@pytest.mark.parametrize(
    "body",
    [
        "\ufeffid,name\n1,Ann\n",
        '\ufeff"id",name\r\n1,"Stone, B"\r\n',
        "\n\r\nid,name\r\n\r\n1,\ufeffAnn",
        "\ufeff\nid,name\n1,Ann",
    ],
    ids=["mark", "mark_crlf_quotes", "blank_first_lines", "mark_on_a_blank_line"],
)
def test_all_readers_handle_bom_and_blank_lines_consistently(spark, tmp_path, body):
    folder = _write_files(tmp_path / "landing", {"a.csv": body})
    native_df, _ = read_csv(spark, folder)
    assert native_df.columns == COLUMNS and native_df.count() == 1
    for source in (
        CsvFiles.from_folder(spark, folder),
        CsvFiles.from_folder(spark, folder, 4),
        _create_csv_upload(spark, body),
    ):
        assert source.files.first()["header"] == COLUMNS
        assert collect_sorted_rows(
            source.records(COLUMNS), *COLUMNS
        ) == collect_sorted_rows(native_df)
