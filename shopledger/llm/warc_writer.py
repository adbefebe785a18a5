"""Write web pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.tasks import (
    Batches,
    map_batches,
    iter_slices,
    to_utf8_bytes,
    iter_values,
)
from shopledger.llm.warc_format import (
    build_chunked_response,
    payload_digest,
    serialize_record,
)
from shopledger.operators.joins import bloom_anti_join, bloom_semi_join, lookup_join
from shopledger.sources.folders import HadoopPath
from shopledger.sources.scratch import ScratchSpace

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_SEGMENT_BYTES = 8 << 20

# Each record is a separate gzip member. For records under 16 MiB the member ends with a zero byte,
# which Spark's text writer supplies as the line separator. This lets the files use Spark's normal
# commit protocol on any storage backend.
_GZIP_MEMBER_TERMINATOR = "\0"
_GZIP_WBITS = 31


@dataclass(frozen=True)
class ArchiveLayout:
    """WARC output settings.

    Blocks are split into segments of at most ``segment_bytes``. Payloads smaller than
    ``min_revisit_bytes`` are not deduplicated.
    """

    segment_bytes: int = 1 << 20
    chunk_bytes: int = 8 << 10
    min_revisit_bytes: int = 0
    gzip_level: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= MAX_SEGMENT_BYTES or self.chunk_bytes < 1:
            raise ValueError(
                f"Sizes must be positive, and segments at most {MAX_SEGMENT_BYTES}."
            )


DEFAULT_LAYOUT = ArchiveLayout()


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Among pages with the same payload, the one with the lowest ``page_id`` (nulls last) is written
    as a response and the rest as revisits. Rows tied for the lowest ID are all responses. A null
    ``html`` is treated as empty, and a null ``url`` as ``about:blank``. The ID is stored in the
    ``Page-ID`` header, and other columns are ignored. Empty input produces a directory with no
    records.
    """
    df = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    df = df.withColumn("digest", F.sha1("payload"))
    sort_key = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    with ScratchSpace() as scratch:
        duplicates = scratch.keep(
            df.where(F.length("payload") >= layout.min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        # Pages that the Bloom filter rules out as duplicates skip the join, avoiding a shuffle.
        candidates = lookup_join(
            bloom_semi_join(df, duplicates, "digest"), duplicates, "digest", how="left"
        )
        captures = candidates.unionByName(
            bloom_anti_join(df, duplicates, "digest"), allowMissingColumns=True
        ).select("page_id", "url", "payload", "original")
        members = map_batches(
            captures,
            partial(_build_gzip_members, layout=layout, date=date),
            "value binary",
        )
        members.select(F.col("value").cast("string")).write.text(
            path, "none", _GZIP_MEMBER_TERMINATOR
        )
    for name in HadoopPath(pages.sparkSession, path).child_names():
        if name.endswith(".txt"):
            HadoopPath(pages.sparkSession, f"{path}/{name}").rename(
                f"{name[:-4]}.warc.gz"
            )


def _build_gzip_members(batches: Batches, layout: ArchiveLayout, date: str) -> Batches:
    pages = iter_values(batch.to_struct_array() for batch in batches)
    records = (
        record for page in pages for record in _serialize_page(page, layout, date)
    )
    for members in iter_slices(
        zlib.compress(r, layout.gzip_level, _GZIP_WBITS) for r in records
    ):
        if not all(
            member.endswith(_GZIP_MEMBER_TERMINATOR.encode()) for member in members
        ):
            raise ValueError("A URL of many megabytes does not fit in a record.")
        yield pa.record_batch({"value": [member[:-1] for member in members]})


def _serialize_page(page: dict, layout: ArchiveLayout, date: str) -> Iterator[bytes]:
    """Serialize a page as a revisit record or a response record, segmented if necessary."""
    digest = payload_digest(page["payload"])
    original = page["original"]
    record_id = _record_id(page, digest)
    common_fields = {"WARC-Date": date, "WARC-Target-URI": _encode_target_uri(page)}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original and original["page_id"] != page["page_id"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
        yield serialize_record(fields | revisit_fields, b"")
        return
    block = build_chunked_response(page["payload"], layout.chunk_bytes)
    segments = [
        block[i : i + layout.segment_bytes]
        for i in range(0, len(block), layout.segment_bytes)
    ]
    fields["Content-Type"] = "application/http;msgtype=response"
    fields["WARC-Segment-Number"] = 1 if len(segments) > 1 else None
    yield serialize_record(fields, segments[0])
    for segment_number, segment in enumerate(segments[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, digest, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield serialize_record(continuation_fields, segment)


def _record_id(page: dict, digest: str, segment_number: int = 1) -> str:
    """Return a deterministic record ID derived from the page's content.

    This lets a revisit compute its response's ID and keeps IDs stable across retries.
    """
    name = f"{page['page_id']} {digest} {segment_number} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    """Percent-encode all but visible ASCII in the URL so that it cannot corrupt the header."""
    return quote(page["url"] or "about:blank", safe=punctuation)
