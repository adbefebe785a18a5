"""Loaders for corpus tables and tokenizer files."""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shopledger.llm.bpe import SHARD_BYTES, BytePairCodec
from shopledger.llm.token_counts import UnigramModel

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

_read_codec = cache(BytePairCodec.from_file)
_read_unigram_model = cache(UnigramModel.from_file)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def load_byte_pair_codec(
    tokenizer_dir: str | None = None, shard_bytes: int = SHARD_BYTES
) -> BytePairCodec:
    return _read_codec(
        _resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir), shard_bytes=shard_bytes
    )


def load_unigram_model(tokenizer_dir: str | None = None) -> UnigramModel:
    return _read_unigram_model(
        _resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR} to it."
        )
    return os.path.join(tokenizer_dir, name)
