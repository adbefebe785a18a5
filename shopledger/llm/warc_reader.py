"""Read WARC archives and reassemble segmented records, including those that span files.

Each file is streamed by a single task, one record at a time. Unsegmented records are decoded in
that task. Only segments are shuffled: they are grouped by origin ID, sorted by segment number and
validated against the declared total length. Chunked transfer encoding is decoded after reassembly,
since a segment may end in the middle of an HTTP chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopledger.llm import warc_format
from shopledger.llm.tasks import Batches, map_batches, iter_values
from shopledger.operators.joins import lookup_join, anti_join
from shopledger.sources.scratch import materialize

# Maps each output column to its WARC header field.
FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "page_id": "page-id",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}

_HEADER_SCHEMA = ", ".join(
    f"{column} string" for column in ["file", *FIELDS, "problem"]
)
_SEGMENT_SCHEMA = (
    f"{_HEADER_SCHEMA}, origin string, number long, total_length long, block binary"
)
_DECODED_SCHEMA = f"{_HEADER_SCHEMA}, payload binary, payload_digest string"
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1 << 10


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``.warc.gz`` and ``.warc`` files, returning one row per logical record.

    The columns are ``file``, the keys of ``FIELDS``, ``problem``, the decoded ``payload`` and
    ``payload_digest``. Corrupt records are retained with ``problem`` set and a null payload.
    Revisit records also have a null payload; see ``resolve_revisits``. Duplicate records produce
    separate rows, but continuation segments are deduplicated. A corrupt gzip stream fails the job.
    """
    chunks = _read_file_chunks(spark, path)
    unsegmented = _map_partitions(chunks, _decode_unsegmented_records, _DECODED_SCHEMA)
    segments = materialize(_map_partitions(chunks, _parse_segments, _SEGMENT_SCHEMA))
    reassembled = _map_partitions(
        _reassemble_segments(segments), lambda rows: map(_decode, rows), _DECODED_SCHEMA
    )
    return unsegmented.union(reassembled).withColumn(
        "page_id", F.col("page_id").try_cast("long")
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``stored`` struct containing ``columns`` from the record that holds the payload.

    Revisits use the referenced response, or null if it is missing. All other records use their
    own values.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).withColumn("stored", F.struct(*columns))
    responses = non_revisits.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("stored").alias("stored")
    )
    revisits = lookup_join(
        records.where(is_revisit).drop("stored"), responses, "refers_to", how="left"
    )
    return non_revisits.unionByName(revisits)


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as ordered binary chunks. Spark never splits a gzip file across tasks.

    Uncompressed files are read as a single value, since record boundaries cannot be identified
    from an arbitrary split offset.
    """

    def read_files(pattern: str, **options: object) -> DataFrame:
        lines = spark.read.text(
            path, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return lines.select(
            F.col("_metadata.file_path").alias("file"), lines.value.cast("binary")
        )

    gzip_chunks = read_files("*.warc.gz", lineSep=warc_format.BLANK_LINE.decode())
    return gzip_chunks.union(read_files("*.warc", wholetext=True))


def _map_partitions(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform``, emitting Arrow batches of a few MB."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for row in transform(iter_values(batch.to_struct_array() for batch in batches)):
            buffer.append(row)
            buffer_bytes += len(row["block"] or b"") + _HEADER_BYTES
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(df, process_partition, schema)


def _parse_physical_records(pieces: Iterator[dict]) -> Iterator[dict]:
    for file, rows in groupby(pieces, itemgetter("file")):
        chunks = (
            chunk
            for row in rows
            for chunk in row["value"].split(warc_format.BLANK_LINE)
        )
        for fields, block, error in warc_format.parse_records(chunks):
            origin_id = (
                fields.get("warc-record-id")
                if "warc-segment-number" in fields
                else None
            )
            yield {column: fields.get(name) for column, name in FIELDS.items()} | {
                "file": file,
                "problem": error,
                "origin": fields.get("warc-segment-origin-id", origin_id),
                "number": warc_format.parse_non_negative_int(
                    fields.get("warc-segment-number")
                ),
                "total_length": warc_format.parse_non_negative_int(
                    fields.get("warc-segment-total-length")
                ),
                "block": block,
            }


def _decode_unsegmented_records(pieces: Iterator[dict]) -> Iterator[dict]:
    return (
        _decode(record)
        for record in _parse_physical_records(pieces)
        if record["origin"] is None
    )


def _parse_segments(pieces: Iterator[dict]) -> Iterator[dict]:
    return (
        record
        for record in _parse_physical_records(pieces)
        if record["origin"] is not None
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Append continuations to each first segment's ``block``, setting ``problem`` on failure."""
    is_continuation = F.col("record_type").eqNullSafe("continuation")
    first_segments = segments.where(~is_continuation)
    continuations = segments.where(is_continuation)
    grouped_continuations = continuations.groupBy("origin").agg(
        F.sort_array(F.collect_set(F.struct("number", "total_length", "block"))).alias(
            "tail"
        )
    )
    # Casting to a Spark string preserves the raw bytes, and array_join copies them only once.
    blocks = F.array_prepend("tail.block", F.col("block")).cast("array<string>")
    numbers = F.col("tail.number")
    total_length = F.try_element_at("tail.total_length", F.lit(-1))
    is_contiguous = numbers == F.sequence(F.lit(2), F.size(numbers).cast("long") + 1)
    error = (
        F.when(numbers != F.array_distinct(numbers), "conflicting segments")
        .when(~is_contiguous | total_length.isNull(), "missing segment")
        .when(total_length != F.length("block"), "wrong total length")
    )
    reassembled = (
        lookup_join(first_segments, grouped_continuations, "origin", how="left")
        .withColumn("block", F.array_join(blocks, "").cast("binary"))
        .withColumn("problem", F.coalesce("problem", error))
        .drop("tail")
    )
    orphans = (
        anti_join(continuations, first_segments, "origin")
        .groupBy(F.col("origin").alias("record_id"), "record_type")
        .agg(F.min("file").alias("file"), F.min("url").alias("url"))
        .withColumn("problem", F.lit("missing first segment"))
    )
    return reassembled.unionByName(orphans, allowMissingColumns=True)


def _decode(record: dict) -> dict:
    """Extract ``payload`` from the record's block and verify it against any declared SHA-1."""
    if record["problem"] or record["record_type"] == "revisit":
        return record
    payload = record["block"]
    if (record["content_type"] or "").startswith("application/http"):
        try:
            payload = warc_format.extract_http_payload(payload)
        except warc_format.FramingError as error:
            return record | {"problem": str(error)}
    digest = warc_format.payload_digest(payload)
    algorithm, _, declared_digest = (
        (record["declared_digest"] or "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        return record | {"problem": "wrong payload digest"}
    return record | {"payload": payload, "payload_digest": digest}
