"""Round-trip tests for WARC archives, using synthetic pages."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from pitchlake.llm.warc import index_records, read_archive, write_archive
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text
from tests.support import rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_pages(count: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (n, f"https://example.org/{n}", f"<p>{generate_text(rng, 200)}</p>")
        for n in range(count)
    ]


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(folder.iterdir())
        if path.is_file()
    }


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    embedded_warc = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    payloads = {
        1: None,
        2: "",
        3: "é" * 50,
        4: "é" * 50,
        5: "x" * 99,
        6: "x" * 99,
        7: embedded_warc,
    }
    payloads |= {8: "long " * 1_000_000, 9: "é" * 50}
    urls = {
        3: "https://example.org/a b\r\nWARC-Type: forged",
        4: "https://example.org/ñ",
    }
    records = [(page_id, urls.get(page_id), html) for page_id, html in payloads.items()]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [*records, *records[2:4], (None, "https://example.org", "no id")],
    )
    write_archive(
        pages.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(1))),
        str(tmp_path),
    )

    archive_df = read_archive(spark, str(tmp_path))
    expected = []
    for page_id, html in payloads.items():
        data = (html or "").encode()
        type_fields = ("revisit", 3) if page_id in (4, 9) else ("response", None)
        expected.append(
            (page_id, len(data), hashlib.sha256(data).hexdigest(), *type_fields)
        )
    assert rows(index_records(archive_df)) == expected
    assert rows(
        archive_df.filter("page_id BETWEEN 2 AND 4"), "page_id", "url", "payload"
    ) == [
        (2, "urn:page:2", b""),
        (3, "https://example.org/a%20b%0D%0AWARC-Type:%20forged", payloads[3].encode()),
        (4, urls[4], None),
    ]


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    records = make_pages(200)
    write_options = {"file_bytes": 10_000, "min_shards": 3}
    manifest = write_archive(
        table(spark, PAGES_SCHEMA, records), str(tmp_path / "one"), **write_options
    )
    shuffled_df = table(spark, PAGES_SCHEMA, records[::-1]).repartition(7)
    write_archive(shuffled_df, str(tmp_path / "two"), **write_options)
    files = read_files(tmp_path / "one")
    manifest_rows = rows(manifest)
    assert files == read_files(tmp_path / "two")
    assert [entry[:3] for entry in manifest_rows] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert 10_000 <= max(map(len, files.values())) < 11_500
    assert [
        n
        for *_, first_id, last_id in manifest_rows
        for n in range(first_id, last_id + 1)
    ] == list(range(200))
    warcinfo_header = b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    assert all(
        gzip.decompress(data).startswith(warcinfo_header) for data in files.values()
    )


def test_reads_only_files_listed_in_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    for count in (30, 4, 0):
        write_archive(
            table(spark, PAGES_SCHEMA, make_pages(count)), str(tmp_path), min_shards=2
        )
        assert rows(read_archive(spark, str(tmp_path)), "page_id") == [
            (n,) for n in range(count)
        ]


def test_corrupt_record_raises_on_read(spark, tmp_path):
    write_archive(table(spark, PAGES_SCHEMA, make_pages(1)), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"<p>", b"<b>"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()
