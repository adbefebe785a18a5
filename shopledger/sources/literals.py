"""Build small DataFrames from literal rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Embed ``rows`` in the query plan, avoiding the Python workers ``createDataFrame`` starts."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row)) for row in rows]
    parsed = F.from_json(F.lit(json.dumps(records)), ArrayType(row_type))
    # The constant filter lets the optimizer prune an empty relation from downstream plans.
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(parsed))
        .where(F.lit(bool(records)))
    )
