"""Test the corpus pipeline end to end on typical, edge-case and empty corpora."""

import pytest

import corpus_pipeline
from shopledger.llm import queries
from shopledger.llm.corpus import load_byte_pair_codec
from tests.llm.support import (
    replace_random_words,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, output_dir, rows, benchmark_texts):
    documents = [
        (doc_id, text, "en" if doc_id else None, None, None) for doc_id, text in rows
    ]
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, documents)
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", enumerate(benchmark_texts)
        ),
        "labels": make_df(spark, "doc_id long, quality int, toxic int", []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    first, second, third, benchmark_text = (
        generate_text(seed, 200) for seed in range(4)
    )
    unchanged = [(1, first), (None, generate_text(4, 9)), (8, generate_text(5, 40_000))]
    rows = [
        *unchanged,
        (1, first),
        (2, "12345 ???"),
        (3, None),
        (4, f"{second}\n{first}"),
        (5, first),
        (6, replace_random_words(first, 0, 2)),
        (7, f"{third} {benchmark_text}"),
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [benchmark_text])
    )
    decoded = load_byte_pair_codec().decode("token_ids").cast("string")
    assert_rows(
        result.select("doc_id", decoded, "lossless"),
        [(doc_id, text, True) for doc_id, text in [*unchanged, (4, second)]],
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [], [])


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.byte_pair_round_trip,
        queries.deduplicated_lines,
        queries.toxicity_scores,
        queries.document_languages,
        queries.unigram_token_counts,
        queries.quality_scores,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert_rows(query(spark, empty_corpus), [])
