"""Test that line deduplication removes only blocks that appear in an earlier document."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopledger.llm import queries
from shopledger.llm.line_dedup import MIN_BLOCK_BYTES, delete_repeated_blocks
from shopledger.llm.patience import find_aligned_blocks, find_common_blocks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

A, B, C, D, E = (generate_text(seed, 20) for seed in range(5))


def test_patience_diff_anchors_on_unique_lines():
    assert find_aligned_blocks("...U", "U...") == [(3, 0, 1)]
    assert find_aligned_blocks("ab.x.cd", "ab.y.cd") == [(0, 0, 3), (4, 4, 3)]
    assert find_aligned_blocks("aaaa", "aaa") == [(0, 0, 3)]
    assert sorted(find_common_blocks("abcde", "deabc")) == [(0, 2, 3), (3, 0, 2)]


@settings(deadline=None, database=None)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_blocks_match_in_order_and_cover_common_items_once(old, new):
    aligned = find_aligned_blocks(old, new)
    blocks = find_common_blocks(old, new)
    assert all(
        i + n <= k and j + n <= m for (i, j, n), (k, m, _) in zip(aligned, aligned[1:])
    )
    assert all(old[i : i + size] == new[j : j + size] for i, j, size in blocks)
    covered = sorted(i for _, start, size in blocks for i in range(start, start + size))
    assert covered == [i for i, item in enumerate(new) if item in old]


def test_deduplication_matches_hand_computed_results(spark):
    short_lines = "one short line\nanother short line\nand a third short line"
    cases = [
        (
            1,
            f"{A}\n{B}\nYes.\n{A}\n{short_lines}",
            f"{A}\n{B}\nYes.\n{A}\n{short_lines}",
        ),
        (2, f"{C}\n  {A}\r\n\n{B}\n\n{D}\n", f"{C}\n\n{D}\n"),
        (3, f"Yes.\n{E}", f"Yes.\n{E}"),
        (4, f"{D}\nmoved\n{C}", "moved"),
        (5, f"before\n{short_lines}\nafter", "before\nafter"),
        (6, f"Yes.\n{E}", ""),
        (6, f"Yes.\n{E}", ""),
        (6, "another text under a used id", "another text under a used id"),
        (None, A, A),
        *((10 + i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    documents = make_documents_df(spark, [case[:2] for case in cases])
    documents = with_conflicting_columns(
        documents.withColumn("n_chars", F.length("text").cast("long"))
    )
    result = delete_repeated_blocks(documents)
    assert result.dtypes == documents.dtypes
    assert_rows(
        result.select("doc_id", "text", "n_chars", "lines"),
        [
            (doc_id, text, None if text is None else len(text), "lines")
            for doc_id, _, text in cases
        ],
    )


def test_frequent_passages_and_long_documents_keep_only_first_occurrences(spark):
    rng = random.Random(0)
    pool = [generate_text(seed, 15) for seed in range(3_000)]
    texts = [
        [pool[0], *rng.sample(pool[1:60], 5), generate_text(-i - 0.5, 15)]
        for i in range(400)
    ]
    texts += [pool, pool[::-1], *[texts[7]] * 50]
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        if new_lines := [line for line in lines if line not in seen]:
            expected.append((doc_id, "\n".join(new_lines)))
        seen.update(lines)
    documents = make_documents_df(spark, enumerate(map("\n".join, texts)))
    assert_rows(delete_repeated_blocks(documents, drop_emptied=True), expected)


def test_removes_short_duplicates_but_keeps_coincidental_matches(spark):
    # Synthetic boilerplate: (line, document frequency, whether its duplicates are removed).
    cases = [
        ("All rights reserved.", 30, True),
        ("Back to top", 2, True),
        ("Home\nAbout\nContact", 2, True),
        ("Read more", 10, True),
        ("版权所有", 10, True),
        ("Quite right.", 9, False),
        ("And.", 30, False),
    ]
    rows, expected = [], []
    for line, doc_frequency, should_remove in cases:
        for occurrence in range(doc_frequency):
            doc_id = len(rows)
            unique_text = generate_text(len(rows), 12)
            rows.append((doc_id, f"{unique_text}\n{line}"))
            expected.append(
                (doc_id, unique_text) if should_remove and occurrence else rows[-1]
            )
    assert_rows(delete_repeated_blocks(make_documents_df(spark, rows)), expected)


def test_removes_frequent_block_including_short_trailing_line(spark):
    unique_texts = [generate_text(i + 0.5, 12) for i in range(22)]
    rows = [
        (i, f"{text}\n{A}" + "\nYes." * (i >= 20))
        for i, text in enumerate(unique_texts)
    ]
    expected = dict(enumerate(unique_texts)) | {
        0: rows[0][1],
        20: f"{unique_texts[20]}\nYes.",
    }
    assert_rows(
        delete_repeated_blocks(make_documents_df(spark, rows)), list(expected.items())
    )


def test_candidate_pairing_matches_brute_force_search_of_earlier_blocks(spark):
    rng = random.Random(1)
    pool = [A, B, "a b", "c d", *"efghijklmn"]
    texts = [rng.choices(pool, k=rng.randint(1, 14)) for _ in range(200)]
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        spans = [
            range(start, end) for end in range(len(lines) + 1) for start in range(end)
        ]
        blocks = {span: "\n".join(lines[span.start : span.stop]) for span in spans}
        removed = {i for span, block in blocks.items() if block in seen for i in span}
        expected.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
            )
        )
        seen.update(block for block in blocks.values() if len(block.split()) > 2)
    documents = make_documents_df(spark, enumerate(map("\n".join, texts)))
    for frequency_threshold in (1, 200):
        assert_rows(
            delete_repeated_blocks(documents, rare_holders=frequency_threshold),
            expected,
        )


def test_query_removes_long_duplicates_and_keeps_first_occurrences(
    spark, sample_dir, sample_texts
):
    rows = sorted(queries.deduplicated_lines(spark, sample_dir).collect())
    seen = set()
    assert [row.doc_id for row in rows] == sorted(sample_texts)
    for row in rows:
        lines = sample_texts[row.doc_id].split("\n")
        retained_lines = [
            line for i, line in enumerate(lines) if i not in row.removed_lines
        ]
        assert row.text == "\n".join(retained_lines)
        assert all(lines[i].strip() in seen | {""} for i in row.removed_lines)
        assert all(
            len(line.encode()) < MIN_BLOCK_BYTES
            for line in retained_lines
            if line in seen
        )
        seen.update(map(str.strip, lines))
