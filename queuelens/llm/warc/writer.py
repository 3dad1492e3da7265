"""Write each page to WARC as a request, a response or revisit, and a metadata record."""

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.files import create_file, create_output_folder
from queuelens.llm.tables import broadcast_if_small, scratch_tables

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNSAFE_URL_CHARS_PATTERN = re.compile(r"[\x00-\x20\x7f<>]")
HOST_AND_TARGET_PATTERN = re.compile(r"(?:[^:/?#]+://([^/?#]*))?([^#]*)")
GZIP_WBITS = 31
PAGES_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    compression_level: int = 1,
) -> str:
    """Archive `page_id`, `url` and `html` in `folder` (or a new shared one) and return its path.

    Each task writes one `.warc.gz` file with one gzip member per record. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest `page_id` stores the payload,
    and the others become revisit records. The metadata record holds the `page-id`.

    Null `html` is written as empty, a null `url` as `about:blank`, and characters that would break
    a header are percent-encoded. Record ids are derived from the row, so duplicate rows produce
    duplicate records. Ties on `page_id` are broken by record id. Rows with a null `page_id` and
    extra columns are ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.filter(F.col("page_id").isNotNull()).select(
        "page_id",
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        # SHA-1 collisions can be forged, so duplicates must also match on a second hash.
        F.xxhash64(payload).alias("check"),
    )
    dedup_keys = ["digest", "check"]
    with scratch_tables(spark) as checkpoint:
        originals = checkpoint(
            payloads.filter(F.length("payload") >= min_revisit_bytes)
            .select(
                *dedup_keys,
                F.struct("page_id", _record_id("response").alias("id")).alias("page"),
            )
            .groupBy(*dedup_keys)
            .agg(F.max("page")["id"].alias("original_id"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        transactions = payloads.join(
            broadcast_if_small(originals), dedup_keys, "left"
        ).select(
            *["page_id", "url", "payload", "digest", "original_id"],
            *(
                _record_id(role).alias(f"{role}_id")
                for role in ("request", "response", "metadata")
            ),
        )
        write_partition = partial(_write_file, folder, captured_at, compression_level)
        transactions.mapInArrow(write_partition, "archive string").write.format(
            "noop"
        ).mode("append").save()
    return folder


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one uncompressed WARC record."""
    lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def _record_id(role: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    name_hash = F.md5(F.concat_ws("\n", F.lit(role), "page_id", "digest", "url"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write_file(
    folder: str, captured_at: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), PAGES_PER_BATCH)
        for page in batch.slice(start, PAGES_PER_BATCH).to_pylist()
    )
    if first_page := next(pages, None):
        archive_path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with create_file(archive_path) as stream:
            for page in chain([first_page], pages):
                for record in _format_page_records(page, captured_at):
                    stream.write(zlib.compress(record, level, GZIP_WBITS))
        yield pa.record_batch({"archive": [archive_path]})


def _format_page_records(page: dict, captured_at: str) -> Iterator[bytes]:
    url = UNSAFE_URL_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", page["url"]
    )

    def build_record(
        record_type: str,
        record_id: str,
        media_type: str,
        fields: dict[str, str],
        block: bytes,
    ) -> bytes:
        base_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": captured_at,
        }
        return format_record(
            base_fields | {"WARC-Target-URI": url, "Content-Type": media_type} | fields,
            block,
        )

    host, target = HOST_AND_TARGET_PATTERN.match(url).groups("")
    request = f"GET {target or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    link_fields = {"WARC-Concurrent-To": page["response_id"]}
    yield build_record(
        "request",
        page["request_id"],
        "application/http; msgtype=request",
        link_fields,
        request,
    )

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(page["payload"])
    fields = {"WARC-Payload-Digest": f"sha1:{page['digest']}"}
    if page["original_id"] in (None, page["response_id"]):
        record_type, block = "response", block + page["payload"]
    else:
        record_type = "revisit"
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": page["original_id"],
        }
    yield build_record(
        record_type,
        page["response_id"],
        "application/http; msgtype=response",
        fields,
        block,
    )

    metadata = f"page-id: {page['page_id']}\r\n".encode()
    yield build_record(
        "metadata",
        page["metadata_id"],
        "application/warc-fields",
        link_fields,
        metadata,
    )
