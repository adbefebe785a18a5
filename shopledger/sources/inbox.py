"""Read folders of incoming CSV files, each with its own header and one record per line.

Parsing operates on ``file_name``, ``line_no`` and ``line_text``, so large files are split across
tasks like any other table, and the same code handles batch reads, streams and archived lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shopledger.functions.amounts import sum_or_zero
from shopledger.functions.csv_lines import (
    parse_header,
    split_fields,
    split_records,
    unquote,
)
from shopledger.functions.raw_text import raw_field
from shopledger.model import REQUIRED_COLUMNS
from shopledger.operators.joins import lookup_join
from shopledger.sources.folders import file_stream_reader
from shopledger.sources.scratch import materialize

MAX_FILES_PER_BATCH = 10_000

# Required columns by file name prefix.
INBOX_FOLDERS = {
    "customers/": REQUIRED_COLUMNS["customers"],
    "order_items/": REQUIRED_COLUMNS["order_items"],
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from all files under a folder, materializing them to keep ``line_no`` stable."""
    return materialize(scan_lines(spark, folder))


def scan_lines(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Scan the lines of a file or folder. ``line_no`` is stable only within a single query plan.

    With ``multi_line``, quoted fields may contain line breaks. Each file is then read in full by a
    single task, so it must fit in that task's memory.
    """
    if not multi_line:
        return numbered(_scan_text_files(spark.read, path))
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.posexplode_outer(split_records(F.col("value"))).alias("row", "value"),
    ).select("file_name", F.struct("row").alias("line_no"), _line_text())


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream lines from files arriving under a folder. Apply ``numbered`` to each micro-batch."""
    if files_per_batch > MAX_FILES_PER_BATCH:
        raise ValueError(f"A batch can take at most {MAX_FILES_PER_BATCH} files.")
    return _scan_text_files(file_stream_reader(spark, files_per_batch), folder)


def numbered(scanned_lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` that preserves file order across splits. Apply directly after the scan."""
    line_no = F.struct("split_start", F.monotonically_increasing_id().alias("row"))
    return scanned_lines.select("file_name", line_no.alias("line_no"), "line_text")


def infer_file_layouts(
    lines: DataFrame, required_cols: Sequence[str] | Column
) -> DataFrame:
    """Return one row per file with its header line, column count and required column positions.

    ``missing_columns`` lists required columns missing from the header, or is null if none are.
    """
    required_array = (
        required_cols
        if isinstance(required_cols, Column)
        else F.lit(list(required_cols))
    )
    header = F.col("names")
    missing_cols = F.array_join(F.array_except(required_array, header), ",")
    return (
        lines.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line"),
            parse_header(F.min_by("line_text", "line_no")).alias("names"),
        )
        .select(
            "file_name",
            "header_line",
            F.size(header).alias("width"),
            F.transform(
                required_array, lambda name: F.array_position(header, name)
            ).alias("positions"),
            F.nullif(missing_cols, F.lit("")).alias("missing_columns"),
        )
    )


def parse_records(
    lines: DataFrame, layouts: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Parse non-empty data lines into the required string columns, with null for missing values.

    ``fault`` is null for a valid record, ``missing_column`` for every record in a file that lacks
    a required column, and ``malformed`` for invalid quoting or more fields than the header has.
    """
    error_reason = F.when(F.isnotnull("missing_columns"), "missing_column").when(
        _is_malformed(F.array_size("fields")), "malformed"
    )
    return (
        with_fields(lines, layouts, required_cols)
        .where(F.col("line_no") != F.col("header_line"))
        .withColumns({name: raw_field(name) for name in required_cols})
        .select(*lines.columns, error_reason.alias("fault"), *required_cols)
    )


def with_fields(
    lines: DataFrame, layouts: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Return headers and non-empty lines with their layout, ``fields`` and required columns."""
    quoted_fields = {
        name: F.get("fields", F.col("positions")[index].cast("int") - 1)
        for index, name in enumerate(required_cols)
    }
    return (
        lookup_join(lines, layouts, "file_name")
        .where((F.col("line_no") == F.col("header_line")) | (F.col("line_text") != ""))
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(quoted_fields)
        .withColumns({name: unquote(F.col(name)) for name in required_cols})
    )


def audit_files(
    lines: DataFrame, required_by_prefix: Mapping[str, Sequence[str]] = INBOX_FOLDERS
) -> DataFrame:
    """Check each file for required columns and count its empty, short and malformed lines."""
    required_cols = F.array().cast("array<string>")
    for prefix, columns in required_by_prefix.items():
        matches_prefix = F.col("file_name").startswith(prefix)
        required_cols = F.when(matches_prefix, F.lit(list(columns))).otherwise(
            required_cols
        )

    line_stats = lines.groupBy(
        "file_name",
        (F.col("line_text") == "").alias("is_empty"),
        F.array_size(split_fields(F.col("line_text"))).alias("num_fields"),
    ).agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
    is_record = ~F.col("is_empty")
    num_fields = F.col("num_fields")
    filters = {
        "num_records": is_record,
        "num_empty": ~is_record,
        "num_short": is_record & (num_fields < F.col("width")),
        "num_malformed": is_record & _is_malformed(num_fields),
    }
    num_data_lines = F.col("lines") - (
        F.col("first_line") == F.col("header_line")
    ).cast("int")
    return (
        line_stats.join(infer_file_layouts(lines, required_cols), "file_name")
        .groupBy(
            "file_name",
            F.isnull("missing_columns").alias("accepted"),
            "missing_columns",
        )
        .agg(
            *[
                sum_or_zero(F.when(filters[name], num_data_lines)).alias(name)
                for name in filters
            ]
        )
    )


def _scan_text_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        _line_text(),
    )


def _line_text() -> Column:
    """Strip the trailing CR left by a CRLF line ending, preserving other carriage returns."""
    line = F.col("value")
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    return text.alias("line_text")


def _is_malformed(num_fields: Column) -> Column:
    return num_fields.isNull() | (num_fields > F.col("width"))
