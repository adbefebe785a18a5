"""Helpers that format query results for reporting tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from shopledger.operators.joins import union_all


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply after all arithmetic to avoid losing precision."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def unpivot_reports(reports: Mapping[str, DataFrame], *labels: str) -> DataFrame:
    """Unpivot and union reports into ``report``, the ``labels``, ``measure`` and ``value``.

    Each report's non-numeric columns map to ``labels`` by position; unused labels are null.
    """

    def unpivot_report(report_name: str, df: DataFrame) -> DataFrame:
        value_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        label_cols = [F.col(name) for name in df.columns if name not in value_cols]
        label_cols += [F.lit(None).cast("string")] * (len(labels) - len(label_cols))
        return df.select(
            F.lit(report_name).alias("report"),
            *[
                column.alias(label)
                for column, label in zip(label_cols, labels, strict=True)
            ],
            *[F.col(name).cast("double") for name in value_cols],
        ).unpivot(["report", *labels], value_cols, "measure", "value")

    return union_all(
        unpivot_report(report_name, df) for report_name, df in reports.items()
    )
