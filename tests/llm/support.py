"""Test corpus builders and brute-force reference implementations. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopledger.llm.plain_sql import get_query_sql
from tests.support import connect_duckdb

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "two words",
    "1234 !?",
    "Ünï cödé\0 漢字 🙂",
    "a" * 70_000,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key count document score lines rest digest first root words trip value group".split()


def make_df(spark, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(2)


def make_documents_df(spark, rows):
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` after ``num_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def reference_connected_components(nodes, edges):
    """Map each node id to the smallest id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_reference_sql(query, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_query_sql(query.__name__)).fetchall()
