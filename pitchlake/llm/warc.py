"""Write pages to deterministic, sharded WARC archives and read them back.

An archive is a folder of ``.warc.gz`` files and a ``manifest`` table that lists them. Each file is
written under a temporary name and then renamed to include its content hash, so task retries and
speculative execution are idempotent. The manifest is written last and is the readers' only source
of truth.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)

from pitchlake.llm import warc_format
from pitchlake.llm.shards import compute_range_bounds, assign_shard
from pitchlake.llm.warc_format import Capture
from pitchlake.llm.words import slice_by_bytes
from pitchlake.operators.joins import join_summary
from pitchlake.operators.staging import materialize, temporary_stages
from pitchlake.session import parallelism
from pitchlake.sources.storage import resolve_arrow_filesystem, path_exists
from pitchlake.sources.tables import Table

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_BATCH_BYTES = 4 * 2**20
_MANIFEST_SCHEMA = {
    "file_name": "string",
    "file_bytes": "bigint",
    "file_sha256": "string",
    "pages": "bigint",
    "first_page_id": "bigint",
    "last_page_id": "bigint",
}
_HEADER_COLUMNS = {
    "page_id": warc_format.PAGE_HEADER.lower(),
    "url": "warc-target-uri",
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_id": "warc-refers-to",
}


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = EPOCH,
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 * 2**20,
    shard_bytes: int = 2**30,
    min_shards: int = 16,
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html), and return the manifest.

    Records are range-partitioned and sorted by id into shards of about ``shard_bytes`` of payload,
    or less if needed to reach ``min_shards``. The writer rolls over to a new file once the
    compressed size reaches ``file_bytes``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id gets a response record and the others get revisit
    records. Writing again replaces the manifest.

    Null html becomes an empty payload, payloads are never truncated, and a page without a URL gets
    a URN. Rows with a null id are dropped. Rows with the same id and payload are deduplicated,
    keeping the URL that sorts first. Other columns are ignored, and empty input produces an empty
    manifest.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        sha2(payload, 256).alias("digest"),
        length(payload).alias("size"),
        payload.alias("payload"),
    ).dropna(subset="page_id")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_shards, *resolve_arrow_filesystem(spark, folder), date, file_bytes
    )
    manifest = _get_manifest_table(spark, folder)
    with temporary_stages():
        digests = materialize(records.drop("payload"))
        bounds = compute_range_bounds(
            digests.select("page_id", "size"), shard_bytes, min_shards
        )
        # Sort each revisit ahead of its page to avoid a join that would shuffle the payloads again.
        manifest.replace(
            records.unionByName(
                _find_revisits(digests, min_revisit_bytes), allowMissingColumns=True
            )
            .withColumn("shard", assign_shard(col("page_id"), bounds))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("page_id", "digest", isnull("original"), "url")
            .mapInArrow(
                write_partition, ", ".join(map(" ".join, _MANIFEST_SCHEMA.items()))
            )
        )
    return manifest.read()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records from the files listed in an archive's manifest.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_id`` (a revisit's
    response record) and ``payload`` (responses only). Raises ``FileNotFoundError`` if the folder
    has no manifest. A missing, corrupt or truncated file fails the job.
    """
    manifest = _get_manifest_table(spark, folder)
    if not path_exists(spark, manifest.path):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    files = manifest.read()
    header_ddl = ", ".join(f"{name} string" for name in _HEADER_COLUMNS)
    return (
        files.repartition(max(min(files.count(), parallelism(spark)), 1))
        .mapInArrow(
            partial(_read_files, *resolve_arrow_filesystem(spark, folder)),
            f"{header_ddl}, payload binary",
        )
        .withColumn("page_id", col("page_id").cast("bigint"))
    )


def index_records(records: DataFrame) -> DataFrame:
    """Index the output of :func:`read_archive`, resolving each revisit to its response's payload.

    Returns ``page_id``, ``payload_bytes``, the hexadecimal SHA-256 ``payload_digest``,
    ``record_type``, and ``refers_to`` (the original ``page_id``, for revisits).
    """
    metadata = materialize(
        records.withColumns(
            {
                "payload_bytes": length("payload").cast("bigint"),
                "payload_digest": sha2("payload", 256),
            }
        ).drop("payload", "url")
    )
    responses = metadata.filter("record_type = 'response'")
    response_lookup = responses.select(
        "record_id", "page_id", "payload_bytes", "payload_digest"
    )
    revisits = join_summary(
        metadata.filter("record_type = 'revisit'").select(
            "page_id", "record_type", "refers_to_id"
        ),
        response_lookup.withColumnsRenamed(
            {"record_id": "refers_to_id", "page_id": "refers_to"}
        ),
        ["refers_to_id"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _get_manifest_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload, each with its lowest-id page as ``original``."""
    eligible = digests.filter(col("size") >= min_bytes)
    originals = eligible.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original")
    )
    return join_summary(eligible, originals, ["digest"]).filter(
        "page_id > original.page_id"
    )


def _write_shards(
    store: FileSystem,
    base: str,
    date: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    store.create_dir(base)
    rows = chain.from_iterable(
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in slice_by_bytes(batch["payload"])
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        pages = groupby(shard_rows, itemgetter("page_id", "digest"))
        records = (_build_record(next(page_rows), date) for _, page_rows in pages)
        # _write_file consumes the same iterator until the file is full, so each iteration is a file.
        for file_index, first_record in enumerate(records):
            stem = f"{shard:06d}-{file_index:04d}"
            info_record = warc_format.build_info_record(
                f"{stem}/{first_record[0].record_id()}", date
            )
            entry = _write_file(
                store,
                base,
                stem,
                info_record,
                chain([first_record], records),
                file_bytes,
            )
            yield pa.RecordBatch.from_pylist([entry])


def _build_record(row: dict, date: str) -> tuple[Capture, bytes]:
    page = Capture(row["page_id"], row["url"], row["digest"])
    if row["original"] is None:
        return page, warc_format.build_response_record(page, row["payload"], date)
    original = Capture(**row["original"], digest=page.digest)
    return page, warc_format.build_revisit_record(page, row["size"], original, date)


def _write_file(
    store: FileSystem,
    base: str,
    stem: str,
    info_record: bytes,
    records: Iterator[tuple[Capture, bytes]],
    file_bytes: int,
) -> dict:
    temp_path = f"{base}/.{stem}-{uuid.uuid4().hex}.open"
    digest = hashlib.sha256(info_record)
    size = len(info_record)
    page_ids = []
    with store.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        stream.write(info_record)
        for page, record in records:
            size += stream.write(record)
            digest.update(record)
            page_ids.append(page.page_id)
            if size >= file_bytes:
                break
    file_name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    store.move(temp_path, f"{base}/{file_name}")
    entry = (
        file_name,
        size,
        digest.hexdigest(),
        len(page_ids),
        page_ids[0],
        page_ids[-1],
    )
    return dict(zip(_MANIFEST_SCHEMA, entry, strict=True))


def _read_files(
    store: FileSystem, base: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        dict.fromkeys(_HEADER_COLUMNS, pa.string()) | {"payload": pa.binary()}
    )
    buffered_rows, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for headers, block in _read_page_records(
            store, f"{base}/{entry['file_name']}", entry["pages"]
        ):
            row = {
                name: headers.get(header) for name, header in _HEADER_COLUMNS.items()
            }
            if row["record_type"] == "response":
                row["payload"] = warc_format.extract_http_payload(block)
            buffered_rows.append(row)
            buffered_bytes += len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _read_page_records(
    store: FileSystem, path: str, expected_count: int
) -> Iterator[tuple[dict, bytes]]:
    page_count = 0
    with store.open_input_stream(path, compression=None) as raw, gzip.open(
        raw
    ) as stream:
        for headers, block in warc_format.parse_records(stream):
            if headers["warc-type"] != "warcinfo":
                page_count += 1
                yield headers, block
    if page_count != expected_count:
        raise ValueError(
            f"{path} holds {page_count} pages, but its manifest lists {expected_count}"
        )
