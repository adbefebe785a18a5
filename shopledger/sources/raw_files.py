"""Strict raw export reader: every record is returned as valid or reported as malformed.

Each file is parsed using its own header, with one record per line unless ``multi_line`` is set.
This lets large files split across tasks and stops a malformed line from corrupting later ones.
Files are parsed once into scratch tables, before any job writes output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopledger.concurrency import run_concurrently
from shopledger.model import REQUIRED_COLUMNS, RawExport
from shopledger.operators.joins import union_all
from shopledger.sources import inbox
from shopledger.sources.csv_tables import InputError, csv_path, require_path
from shopledger.sources.scratch import materialize

BROKEN_QUOTING = "broken_quoting"
EXTRA_FIELDS = "extra_fields"
_SOUND, _HEADER = "sound", "header"


class MalformedRecords(InputError):
    """Raised on invalid quoting or extra fields. ``files`` lists the affected files by table."""

    def __init__(self, files: Mapping[str, Sequence[str]]):
        self.files = files
        file_list = "".join(
            f"\n  {name}" for file_names in files.values() for name in file_names
        )
        super().__init__(
            f"These files have malformed records:{file_list}\n"
            "Mend them, have them set aside, or allow line breaks in fields if that is the cause."
        )


class RawTable(NamedTuple):
    """Valid records as strings (``sound``), ``malformed`` records, and counts covering both."""

    sound: DataFrame
    malformed: DataFrame
    num_records: int
    num_broken_quoting: int
    num_extra_fields: int


def export_paths(
    folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the five input paths: ``<folder>/<table>.csv`` unless overridden by ``file_names``."""
    paths = {name: csv_path(folder, name) for name in RawExport._fields}
    for name, file_name in (file_names or {}).items():
        if name not in paths:
            raise InputError(
                f"An export has no table {name}; it has {', '.join(paths)}."
            )
        paths[name] = f"{folder}/{file_name}"
    return paths


def read_raw_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    multi_line: bool = False,
    quarantine: bool = False,
    keep_text: bool = False,
) -> dict[str, RawTable]:
    """Read the five inputs at ``export_paths``. Fail on malformed records unless ``quarantine``."""

    def read_table(name: str) -> RawTable:
        return read_raw_table(
            spark, paths[name], REQUIRED_COLUMNS[name], multi_line, keep_text
        )

    tables = run_concurrently(spark, RawExport._fields, read_table)
    invalid_tables = [
        name for name, t in tables.items() if t.num_broken_quoting or t.num_extra_fields
    ]
    if invalid_tables and not quarantine:
        raise MalformedRecords(
            {
                name: _collect_file_names(tables[name].malformed)
                for name in invalid_tables
            }
        )
    return tables


def get_valid_records(tables: Mapping[str, RawTable]) -> RawExport:
    return RawExport(**{name: table.sound for name, table in tables.items()})


def malformed_records(tables: Mapping[str, RawTable]) -> DataFrame:
    """Return ``table_name``, ``file_name``, ``line_text`` and ``reason`` per malformed record."""
    return union_all(
        table.malformed.select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def read_raw_table(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str],
    multi_line: bool = False,
    keep_text: bool = False,
) -> RawTable:
    """Read a file or folder, raising ``InputError`` if any file lacks a required column.

    Valid records have the required columns and a ``line_no`` that sorts by file name, then position
    in the file. With ``keep_text``, they also retain the original ``line_text``. Records with fewer
    fields than the header are considered valid.
    """
    lines = inbox.scan_lines(spark, require_path(spark, path), multi_line)
    num_files = len(lines.inputFiles())
    layouts = inbox.infer_file_layouts(lines, required_cols)
    if num_files <= inbox.MAX_FILES_PER_BATCH:
        layouts = F.broadcast(layouts)

    line_type = F.col("kind")
    line_type_expr = (
        F.when(F.col("line_no") == F.col("header_line"), _HEADER)
        .when(F.isnull("fields"), BROKEN_QUOTING)
        .when(F.size("fields") > F.col("width"), EXTRA_FIELDS)
        .otherwise(_SOUND)
    )
    parsed_df = (
        inbox.with_fields(lines, layouts, required_cols)
        .withColumn("kind", line_type_expr)
        .select(
            F.struct("file_name", "line_no.*").alias("line_no"),
            F.when((line_type != _SOUND) | F.lit(keep_text), F.col("line_text")).alias(
                "line_text"
            ),
            "file_name",
            "missing_columns",
            "kind",
            *required_cols,
        )
    )
    observation = Observation()
    count_exprs = [
        F.count_if(line_type == name).alias(name)
        for name in (_HEADER, _SOUND, BROKEN_QUOTING, EXTRA_FIELDS)
    ]
    records = materialize(
        parsed_df.observe(
            observation, F.count("missing_columns").alias("lacking"), *count_exprs
        )
    )
    counts = Counter(observation.get)

    if counts["lacking"]:
        invalid_headers = records.where(
            (line_type == _HEADER) & F.isnotnull("missing_columns")
        )
        files = sorted(invalid_headers.select("file_name", "missing_columns").collect())
        raise InputError(
            "\n".join(f"{name} lacks the columns {missing}." for name, missing in files)
        )
    if counts[_HEADER] < max(num_files, 1):
        raise InputError(
            f"{path} is or has an empty file, which lacks the required columns."
        )
    error_counts = counts[BROKEN_QUOTING], counts[EXTRA_FIELDS]
    valid_df = records.where(line_type == _SOUND).select(
        "line_no", "line_text", *required_cols
    )
    malformed_df = records.where(
        line_type.isin(BROKEN_QUOTING, EXTRA_FIELDS) & F.lit(any(error_counts))
    )
    return RawTable(
        valid_df if keep_text else valid_df.drop("line_text"),
        malformed_df.select("file_name", "line_text", line_type.alias("reason")),
        counts[_SOUND] + sum(error_counts),
        *error_counts,
    )


def _collect_file_names(records: DataFrame) -> list[str]:
    """Collect sorted, distinct file names. Safe, as the driver already listed them for the scan."""
    return sorted(
        row.file_name for row in records.select("file_name").distinct().collect()
    )
