import base64
import gzip
import hashlib
import json
import random
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from claimwright.llm import archive_reader, warc_records, zip_directory
from claimwright.llm.archive_reader import (
    find_archives,
    read_index,
    read_records,
    resolve_revisits,
)
from claimwright.llm.archive_writer import write_archives
from claimwright.llm.queries import archived_pages, read_corpus_table
from claimwright.llm.queries_sql import ARCHIVED_PAGES_SQL
from claimwright.llm.warc_records import format_record, parse_record, scan_records
from claimwright.llm.zip_directory import (
    read_data_offset,
    read_member_lines,
    read_directory,
)
from claimwright.sources.tables import create_small_dataframe
from claimwright.sources.workspace import store
from tests.llm.corpora import assert_matches_corpus_sql

PAGES_SCHEMA = "page_id long, url string, html string"


def write_third_party_package(path, warc_method=zipfile.ZIP_STORED, indexed=True):
    """Write a package that mimics a third-party tool's output. Its last record is deliberately corrupted."""

    def build_record(name):
        header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: {name}\r\nContent-Length: 3\r\n\r\n"
        return f"{header}{name * 3}\r\n\r\n".encode()

    members = {
        "plain.warc": {"a": build_record("a"), "b": build_record("b")},
        "packed.warc.gz": {
            "c": gzip.compress(build_record("c")),
            "d": gzip.compress(build_record("d"))[:-9],
        },
    }
    index = b""
    with zipfile.ZipFile(path, "w") as package:
        for filename, records in members.items():
            content = b"".join(records.values())
            package.writestr(f"archive/{filename}", content, warc_method)
            for url, data in records.items():
                entry = {
                    "url": url,
                    "offset": str(content.index(data)),
                    "length": str(len(data)),
                    "filename": filename,
                }
                index += gzip.compress(f"{url} 2020 {json.dumps(entry)}\n".encode())
        if indexed:
            package.writestr("indexes/index.cdx.gz", index)


@pytest.mark.parametrize("start", [0, 5 * 1024**3])
def test_read_directory_matches_zipfile(tmp_path, monkeypatch, start):
    monkeypatch.setattr(zip_directory, "CHUNK_BYTES", 50)
    # Starting 5 GB into a sparse file forces ZIP64 offsets without using the disk space.
    with (tmp_path / "a.zip").open("wb") as file:
        file.seek(start)
        with zipfile.ZipFile(file, "w") as package:
            with package.open("größe.txt", "w", force_zip64=True) as member:
                member.write(b"stored")
            package.writestr("lines", b"line\n" * 500, zipfile.ZIP_DEFLATED)
            package.comment = b"PK\x05\x06 looks like the end record of a ZIP file"
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        stored, deflated = members = read_directory(file)
        assert members == [
            (i.filename, i.compress_type, i.header_offset, i.compress_size)
            for i in package.infolist()
        ]
        assert (
            file.read_at(stored.stored_size, read_data_offset(file, stored))
            == b"stored"
        )
        assert list(read_member_lines(file, deflated)) == [b"line"] * 500 + [b""]


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"not a package" * 9])
def test_rejects_non_zip_files(content):
    with pytest.raises(ValueError, match="no ZIP directory"):
        read_directory(pa.BufferReader(content))


def test_reads_selected_records_from_third_party_zip64_package(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_third_party_package(tmp_path / "with space.wacz")
    archives = find_archives(spark, str(tmp_path))
    rows = read_records(
        read_index(archives.union(archives)).where("url != 'a'")
    ).collect()
    results = [
        (row.url, row.payload, row.error is None)
        for row in sorted(rows, key=lambda row: row.offset)
    ]
    assert results == [("b", b"bbb", True), ("c", b"ccc", True), (None, None, False)]


@pytest.mark.parametrize(
    "options", [{"warc_method": zipfile.ZIP_DEFLATED}, {"indexed": False}]
)
def test_unreadable_package_error_includes_filename(spark, tmp_path, options):
    write_third_party_package(tmp_path / "bad.zip", **options)
    with pytest.raises(PythonException, match="cannot read .*bad.zip"):
        read_index(find_archives(spark, str(tmp_path))).collect()


def resource(target_uri, payload, gzipped=True):
    record = format_record(
        {"WARC-Target-URI": target_uri, "WARC-Date": "2020-01-02T03:04:05.678Z"},
        payload,
    )
    return record if gzipped else gzip.decompress(record)


@pytest.mark.parametrize("gzipped", [True, False])
def test_scan_finds_all_top_level_records_and_ignores_nested_records(
    monkeypatch, gzipped
):
    monkeypatch.setattr(warc_records, "READ_AHEAD_BYTES", 100_000)
    payloads = [
        b"",
        resource("inner", b"x", gzipped),
        random.Random(0).randbytes(300_000),
        bytes(5_000_000),
        b"\r\n",
    ]
    data = (
        b"before"
        + b"".join(resource("outer", payload, gzipped) for payload in payloads)
        + b"after"
    )
    records = scan_records(
        pa.BufferReader(data), len(b"before"), len(data) - len(b"after")
    )
    assert [
        parse_record(data[offset : offset + length])[1] for offset, length, _ in records
    ] == payloads


# Deliberately corrupted for the test.
@pytest.mark.parametrize(
    "data, message",
    [
        (resource("a", b"payload")[:-3], "cut short"),
        (resource("a", b"payload", gzipped=False)[:-6], "cut short"),
        (
            gzip.compress(resource("a", b"payload", gzipped=False) * 2),
            "gzipped together",
        ),
        (resource("a", b"payload") + b"junk", "does not start with a WARC record"),
    ],
    ids=["short gzip", "short plain", "one stream", "junk"],
)
def test_scan_raises_on_corrupt_data(data, message):
    with pytest.raises(ValueError, match=message):
        list(scan_records(pa.BufferReader(data), 0, len(data)))


def test_reads_unindexed_warc_files(spark, tmp_path):
    records = {
        name: resource(name, name.encode(), gzipped=name != "d") for name in "abcd"
    }
    entry = {
        "url": "a",
        "offset": 0,
        "length": len(records["a"]),
        "filename": "one/data.warc.gz",
    }
    with zipfile.ZipFile(tmp_path / "partly.wacz", "w") as package:
        package.writestr("archive/one/data.warc.gz", records["a"])
        package.writestr("archive/two/data.warc.gz", records["b"] + records["c"])
        package.writestr("indexes/index.cdxj", f"a 20200102030405 {json.dumps(entry)}")
    with zipfile.ZipFile(tmp_path / "bare.zip", "w") as package:
        package.writestr("plain.warc", records["d"])
        package.writestr("empty.warc", b"")
    index = read_index(find_archives(spark, str(tmp_path)))
    assert sorted(index.select("url", "timestamp").collect()) == [
        (name, "20200102030405") for name in records
    ]
    assert dict(read_records(index).select("url", "payload").collect()) == {
        name: name.encode() for name in records
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large = random.Random(0).randbytes(1_500_000).hex()
    rows = [
        (5, "http://a/b c\r\nX: 1", warc_like),
        (3, None, warc_like),
        (3, None, warc_like),
        (None, "", warc_like),
    ]
    rows += [(7, "u", None), (8, "u", ""), (9, "u", large), (10, "v", large)]
    pages = create_small_dataframe(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "1 AS content", "1 AS original"
    )
    manifest = write_archives(
        pages.coalesce(2),
        f"file://{tmp_path}",
        min_revisit_bytes=1,
        max_archive_bytes=500,
    )
    records = resolve_revisits(
        store(read_records(read_index(manifest))), ["page_id", "payload"]
    ).collect()
    payloads = Counter((row.page_id, row.original.payload.decode()) for row in records)
    assert payloads == Counter((page_id, html or "") for page_id, _, html in rows)
    revisits = {
        row.url: (row.original.page_id, row.payload)
        for row in records
        if row.record_type == "revisit"
    }
    assert revisits == {"http://a/b%20c%0D%0AX:%201": (3, b""), "v": (9, b"")}

    assert len(list(tmp_path.glob("*.wacz"))) == manifest.count() > 2
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for entry in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    entry["hash"]
                    == f"sha256:{hashlib.sha256(package.read(entry['path'])).hexdigest()}"
                )
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_records(
            read_index(
                write_archives(
                    create_small_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path)
                )
            )
        ).collect()
        == []
    )


def test_archived_pages_matches_sql(spark, small_dir, tmp_path):
    pages = read_corpus_table(spark, small_dir, "pages")
    duplicates = pages.selectExpr(
        "-1 - page_id", "url", "CASE page_id % 3 WHEN 0 THEN html WHEN 1 THEN '' END"
    )
    pages.union(duplicates).toPandas().to_parquet(tmp_path / "pages.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_matches_corpus_sql(
        archived_pages(spark, str(tmp_path)), tmp_path, ARCHIVED_PAGES_SQL
    )


def test_archived_pages_matches_python_reference(spark, tmp_path):
    bodies = [
        "<p>é😀</p>",
        None,
        "<p>a</p>",
        "",
        "<p>a</p>",
        "<P>a</P>",
        "WARC/1.1\r\n\r\n",
        "<p>a</p>",
    ]
    rows = [
        (50 - n, f"https://example.com/{n % 3}", html)
        for n, html in enumerate(bodies + ["long " * 10**6] * 2)
    ]
    pages = create_small_dataframe(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "1 AS content", "1 AS original"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected, first_ids = [], {}
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = first_ids.setdefault(payload, page_id)
        storage = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *storage,
            )
        )
    assert sorted(archived_pages(spark, str(tmp_path)).collect()) == expected


def test_revisits_without_record_reference_are_resolved_by_digest(spark):
    rows = [
        ("response", "<2>", "A", "second"),
        ("resource", "<1>", "A", "first"),
        ("request", "<0>", "A", "asked"),
        ("response", "<3>", None, "no digest"),
        ("revisit", "<4>", "A", "again"),
        ("revisit", "<5>", "B", "original absent"),
        ("revisit", "<6>", None, "nothing stated"),
    ]
    records = create_small_dataframe(
        spark,
        rows,
        "record_type string, record_id string, stated_digest string, url string",
    )
    resolved = (
        resolve_revisits(records, ["url"], by_digest=True)
        .select("url", "original.url")
        .collect()
    )
    original_urls = {"again": "first", "original absent": None, "nothing stated": None}
    assert sorted(map(tuple, resolved)) == sorted(
        (url, original_urls.get(url, url)) for *_, url in rows
    )


def test_record_batches_are_bounded_by_payload_size(spark, tmp_path, monkeypatch):
    pages = create_small_dataframe(
        spark,
        [(n, None, str(n) * 400) for n in range(7)],
        "page_id long, url string, html string",
    )
    index = read_index(write_archives(pages.coalesce(1), str(tmp_path / "archives")))
    locations = index.selectExpr(
        "archive", "member", "offset", "length", "0 AS stretch"
    ).orderBy("archive", "offset")
    monkeypatch.setattr(archive_reader, "PAYLOAD_BYTES_PER_BATCH", 1_000)
    batches = archive_reader._read_record_batches(
        iter(locations.toArrow().to_batches())
    )
    assert [batch.num_rows for batch in batches] == [3, 3, 1]
