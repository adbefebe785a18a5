"""Resumable end-to-end pipeline from raw files to reports."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.concurrency import run_concurrently
from shopledger.model import DEFAULT_SCOPE, Scope
from shopledger.operators import reports
from shopledger.operators.sales import Sales
from shopledger.plans import analysis, clean_layer, reporting
from shopledger.sources import csv_tables, raw_files
from shopledger.sources.folders import HadoopPath
from shopledger.sources.parquet import write_table

log = logging.getLogger(__name__)


def raw_to_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    file_names: Mapping[str, str] | None = None,
    multi_line: bool = False,
    quarantine: bool = False,
) -> DataFrame:
    """Clean, publish, validate, analyse and report; return the monthly KPIs.

    Each stage overwrites its own directory under ``output_dir``. A rerun with the same input files
    and options skips completed stages. If either has changed, all stages run again.
    """
    input_paths = raw_files.export_paths(input_dir, file_names).values()
    tracker = _StageTracker(
        spark,
        output_dir,
        _compute_run_id(spark, input_paths, scope, multi_line, quarantine),
    )

    tracker.run(
        clean=lambda stage_dir: clean_layer.build_clean_layer(
            spark, input_dir, stage_dir, file_names, multi_line, quarantine
        )
    )
    # Each clean file is the output of a single task, so it does not need to be splittable.
    tracker.run(
        tables=lambda stage_dir: clean_layer.publish_clean_layer(
            spark, tracker.folder("clean"), stage_dir, multi_line=True
        )
    )
    shop = clean_layer.register_tables(spark, tracker.folder("tables"))
    tracker.run(checks=partial(analysis.run_data_checks, shop))

    sales = Sales(shop.orders, shop.order_items, scope)
    tracker.run(
        kpis=partial(analysis.run_core_kpis, sales, shop.products),
        customers=partial(
            analysis.run_customer_analysis, sales, shop.customers, shop.products
        ),
        workbook=lambda stage_dir: reporting.export_workbook(
            sales.shared(), shop.customers, stage_dir
        ),
        overview=lambda stage_dir: write_table(
            reports.monthly_kpis(sales.shared()), stage_dir, "monthly_kpis"
        ),
    )
    tracker.run(
        dashboard=lambda stage_dir: reporting.refresh_dashboard(
            sales, shop.products, stage_dir, kpis_dir=tracker.folder("kpis")
        )
    )
    return spark.read.parquet(f"{tracker.folder('overview')}/monthly_kpis").orderBy(
        "order_month"
    )


class _StageTracker:
    """Track completed stages with empty marker files in ``_progress/<number>-<run id>``.

    Only the latest run can be resumed, since it has overwritten the output of earlier runs.
    """

    def __init__(self, spark: SparkSession, output_dir: str, run_id: str):
        self._spark = spark
        self._output_dir = output_dir
        runs = HadoopPath(spark, f"{output_dir}/_progress").child_names()
        if not runs or not runs[-1].endswith(run_id):
            run_number = int(runs[-1].partition("-")[0]) + 1 if runs else 1
            runs.append(f"{run_number:06d}-{run_id}")
        self._markers = f"{output_dir}/_progress/{runs[-1]}"
        self._marker("started").touch()

    def folder(self, stage: str) -> str:
        return f"{self._output_dir}/{stage}"

    def run(self, **stages: Callable[[str], object]) -> None:
        """Run the pending stages concurrently, each with its own output directory."""

        def run_stage(stage: str) -> None:
            stages[stage](self.folder(stage))
            self._marker(stage).touch()
            log.info("Finished the stage %s.", stage)

        pending = [stage for stage in stages if not self._marker(stage).exists()]
        run_concurrently(self._spark, pending, run_stage)

    def _marker(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._markers}/{name}")


def _compute_run_id(spark: SparkSession, paths: Iterable[str], *options: object) -> str:
    """Hash the options and the file paths, sizes and modification times, without reading content."""
    paths = [csv_tables.require_path(spark, path) for path in paths]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    metadata_hash = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(f"{metadata_hash} {options!r}".encode()).hexdigest()
