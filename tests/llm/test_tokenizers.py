"""Test BPE token IDs against tiktoken and unigram counts against the tokenizers library."""

import base64
import hashlib
import os
from dataclasses import replace
from functools import cache
from itertools import permutations, product
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers.models import Unigram

from shopledger.llm import corpus, queries
from shopledger.llm.bpe import SPLIT_PATTERN, BytePairCodec
from shopledger.llm.token_counts import (
    ForwardTrie,
    PieceMatcher,
    TokenCounter,
    aggregate_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

EDGE_CASE_STRINGS = st.text("aelstv'0 1.-=\n\t\r\x1c\x85  ﻿é漢🙂\0▁", max_size=60)
# These thresholds make a small trie use level-only, mixed and branch-only scoring, respectively.
WIDE_LEVELS = [1, 3, 10_000]


def tokenizer_file(name):
    return Path(os.environ[corpus.TOKENIZER_DIR_ENV_VAR]) / name


@cache
def encoders(name=corpus.BYTE_PAIR_FILE):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec(ranks, shard_bytes=2_000), reference.encode_ordinary


@cache
def counters(wide_level=1):
    model = corpus.load_unigram_model()
    normalize = sentencepiece.SentencePieceProcessor(
        model_proto=model.model_proto
    ).normalize
    fallbacks = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    reference = Unigram(
        [*fallbacks, *model.scores.items()], unk_id=0, byte_fallback=True
    )
    return TokenCounter(model, wide_level), lambda t: len(
        reference.tokenize(normalize(t or ""))
    )


@pytest.mark.parametrize("name", [corpus.BYTE_PAIR_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(lambda t, repeats: t * repeats, EDGE_CASE_STRINGS, st.integers(1, 9)),
        min_size=1,
    )
)
def test_bpe_token_ids_match_tiktoken(name, texts):
    codec, reference_encode = encoders(name)
    parts = codec.encode_shard([text.encode() for text in texts])
    assert [ids.tolist() for part in parts for ids in part] == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+ ?|\s"])
def test_word_boundaries_match_tiktoken_at_whitespace_and_end_of_text(pattern):
    spaces = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    texts = [
        f"a {left} {right}b  {left}c  "
        for left in spaces
        for right in [*spaces, "", "'s"]
    ]
    # Pair every byte with a leading and a trailing space so a wrong boundary changes the IDs.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = (
        byte_tokens
        + [b" " + byte for byte in byte_tokens]
        + [byte + b" " for byte in byte_tokens]
    )
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    reference = tiktoken.Encoding(
        "pairs", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    parts = BytePairCodec(ranks, pattern).encode_shard(
        [text.encode() for text in texts]
    )
    assert [
        ids.tolist() for part in parts for ids in part
    ] == reference.encode_ordinary_batch(texts)


def test_overlapping_consecutive_merges_apply_in_rank_order():
    texts = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("abc", repeat=size)
    ]
    for pairs in permutations([b"ab", b"bc", b"aa", b"cc"]):
        tokens = [
            *(bytes([byte]) for byte in range(256)),
            *pairs,
            b"aacc",
            b"ccab",
            b"aaaa",
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        reference = tiktoken.Encoding(
            "few", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        parts = BytePairCodec(ranks).encode_shard([text.encode() for text in texts])
        expected = list(map(reference.encode_ordinary, texts))
        assert [ids.tolist() for part in parts for ids in part] == expected


def test_edge_case_texts_round_trip_across_shards(spark):
    codec, reference_encode = encoders()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<|endoftext|>",
        "." * 1_001,
        *(generate_text(seed, 90) for seed in range(30)),
    ]
    encoded = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts))
    ).withColumn("ids", codec.encode("text"))
    assert_rows(
        encoded.select("doc_id", "ids", codec.decode("ids")),
        [
            (i, reference_encode(text or ""), (text or "").encode())
            for i, text in enumerate(texts)
        ],
    )


def test_round_trip_preserves_invalid_utf8(spark):
    # Synthetic input with deliberately invalid UTF-8 bytes.
    invalid_utf8 = b"caf\xe9 \xff\xfe ok"
    round_trip = encoders()[0].round_trip(F.lit(invalid_utf8).cast("string"))
    assert_rows(spark.range(1).select(round_trip.decoded), [(invalid_utf8,)])


def test_decode_rejects_unknown_token_id(spark):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(encoders()[0].decode(F.array(F.lit(-1)))).collect()


def test_rejects_vocabulary_not_in_merge_order():
    with pytest.raises(ValueError, match="lower rank"):
        BytePairCodec(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257}
        )


def test_round_trip_query_hashes_token_ids_and_text(spark, sample_dir, sample_texts):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ids = {doc_id: encoders()[1](text) for doc_id, text in sample_texts.items()}
    assert_rows(
        queries.byte_pair_round_trip(spark, sample_dir),
        [
            (
                doc_id,
                len(ids[doc_id]),
                hash_text(" ".join(map(str, ids[doc_id]))),
                hash_text(text),
            )
            for doc_id, text in sample_texts.items()
        ],
    )


@pytest.mark.parametrize("wide_level", WIDE_LEVELS)
@settings(deadline=None, database=None)
@given(st.lists(EDGE_CASE_STRINGS, min_size=1))
def test_trie_counts_match_reference_viterbi(wide_level, texts):
    counter, reference_count = counters(wide_level)
    assert counter.count([text.encode() for text in texts]) == list(
        map(reference_count, texts)
    )


@pytest.mark.parametrize("wide_level", WIDE_LEVELS)
def test_trie_shares_prefixes_and_prefers_most_likely_path_over_shortest(wide_level):
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "▁ab": -5.0, "bb": -1.5}
    model = replace(corpus.load_unigram_model(), scores=scores)
    texts = [text.encode() for text in ("ab", "abb", "abé", "ab ab")]
    assert TokenCounter(model, wide_level).count(texts) == [3, 3, 5, 6]
    trie = ForwardTrie(PieceMatcher(model), ["▁ab", "▁abb", "▁abé"], wide_level)
    assert trie.nodes == len(["", "▁", "▁a", "▁ab", "▁abb", "▁abé"])


@pytest.mark.parametrize("wide_level", WIDE_LEVELS)
@pytest.mark.parametrize(
    ("byte_fallback", "counts"), [(True, [2, 3, 5]), (False, [2, 2, 2])]
)
def test_unknown_character_uses_fallback_only_outside_piece(
    wide_level, byte_fallback, counts
):
    scores = {"▁": -1.0, "a": -1.0, "aé": -2.0}
    model = replace(
        corpus.load_unigram_model(), scores=scores, byte_fallback=byte_fallback
    )
    assert (
        TokenCounter(model, wide_level).count([t.encode() for t in ("aé", "é", "🙂")])
        == counts
    )


def test_aggregates_token_counts_for_edge_case_texts(spark):
    model = corpus.load_unigram_model()
    reference_count = counters()[1]
    documents = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")])
    )
    totals = aggregate_token_counts(documents, model, "doc_id").select(
        "doc_id", "n_tokens"
    )
    expected = dict(enumerate(map(reference_count, EDGE_CASE_TEXTS))) | {None: 1, 3: 2}
    assert_rows(totals, expected.items())
    assert_rows(aggregate_token_counts(documents.limit(0), model), [(0, 0, 0)])


def test_count_query_matches_reference_and_approximates_bpe_count(
    spark, sample_dir, sample_texts
):
    counts = dict(queries.unigram_token_counts(spark, sample_dir).collect())
    assert counts == {
        doc_id: counters()[1](text) for doc_id, text in sample_texts.items()
    }
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(corpus.SENTENCEPIECE_FILE))
    )
    bpe_count = sum(len(bpe_tokenizer.encode(text)) for text in sample_texts.values())
    assert sum(counts.values()) == pytest.approx(bpe_count, rel=0.1)
