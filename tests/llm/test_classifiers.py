"""Tests for the language, toxicity and quality classifiers and their training data sampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import language, quality, queries, toxicity, words
from shopledger.llm.corpus import read_table
from shopledger.llm.training import SampleLimit, draw_training_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic alphabets and insults for these tests.
ALPHABETS = {"el": "αβγδεζηθικ", "one": "abcdefghij", "two": "aeiklmnopq"}
INSULTS = "grumblewort snarkle fopdoodle"


def evaluate_column(spark, column, texts):
    rows = (
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def get_labeled_holdout(spark, query, data_dir):
    scores = query(spark, data_dir).toPandas()
    assert len(scores) == read_table(spark, data_dir, "documents").count()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    return scores[scores.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    texts = [
        (
            generate_text(i, 40)
            if i < 560
            else replace_random_words(generate_text(0.5, 99), i, 1)
        )
        for i in range(600)
    ]
    labels = [
        (i, "common" if i < 500 else "rare" if i < 560 else "copied")
        for i in range(600)
    ]
    labels += [(None, "lost"), (999, "lost"), (1, None), (2, "disputed")]
    documents = make_documents_df(spark, enumerate(texts))
    labels = make_df(spark, "doc_id long, kind string", labels)
    sample = draw_training_sample(documents, labels, "kind", SampleLimit(90, 25_000))
    num_common, num_copied, num_rare = np.bincount(sample.targets)
    assert sum(map(len, sample.texts)) <= 25_000 and len(sample.classes) == 3
    assert num_copied == 1 and 0.5 < num_common / num_rare < 2
    resampled = draw_training_sample(
        documents.repartition(5), labels, "kind", SampleLimit(90, 25_000)
    )
    assert resampled.texts == sample.texts


def test_identifies_languages_and_rejects_texts_without_letters(spark):
    rows = [
        (i, generate_text(i, 30, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 50)
    ]
    rows += [(200, None, "one"), (None, "abc", "one"), (201, "abc", None), rows[0]]
    documents = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )
    model = language.fit_language_model(documents)
    mixed_text = generate_text(1, 2_000, ALPHABETS["one"]) + generate_text(
        2, 120_000, ALPHABETS["two"]
    )
    texts = [
        generate_text(0.5, 4, alphabet).upper() for alphabet in ALPHABETS.values()
    ] + [mixed_text]
    predictions = evaluate_column(
        spark, model.predict("text"), [*texts, None, "", "12 ?! 🙂"]
    )
    assert [lang for lang, _ in predictions] == [*ALPHABETS, "two", "und", "und", "und"]
    assert all(score > 0.9 for _, score in predictions[:4]) and all(
        score == 0 for _, score in predictions[4:]
    )
    identified_df = language.drop_unidentified(documents, model)
    assert (
        identified_df.columns == documents.columns
        and identified_df.count() == len(rows) - 1
    )


def test_ngram_counts_are_independent_of_chunk_boundaries():
    features, counts = language.count_ngrams([b"ab " * words.CHUNK_CHARS, b""])
    assert sorted(counts[: features.offsets[1]] - words.CHUNK_CHARS) == [
        -1,
        *[0] * 7,
        1,
    ]
    assert counts[features.offsets[1] :].tolist() == [1]


def test_l1_penalty_zeroes_uninformative_feature_weights():
    examples = [
        (np.array([i % 2, 2 + i]), np.array([1, 0.01]), i % 2) for i in range(100)
    ]
    weights = language.FtrlConfig().fit(examples, classes=2)
    assert weights[0, 0] > 0 > weights[1, 0] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((5_000, 3))
    targets = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_language_model_is_accurate_and_calibrated_on_holdout(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).where("held_out")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    holdout = predictions.join(read_table(spark, sample_dir, "documents"), "doc_id")
    accuracy, confidence = holdout.agg(F.avg(is_correct), F.avg("score")).first()
    assert accuracy > 0.98 and confidence == pytest.approx(accuracy, abs=0.02)


def test_detects_toxic_passage_in_long_text(spark):
    def make_toxic_text(seed):
        return " ".join(
            f"{generate_text(f'{seed}{word}', 15)} {word}" for word in INSULTS.split()
        )

    rows = [
        (i, make_toxic_text(i) if i % 3 == 0 else generate_text(i, 50))
        for i in range(150)
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, [*rows, (150, None), (151, ""), rows[0]])
    )
    labels = make_df(
        spark, "doc_id long, toxic int", [(i, int(i % 3 == 0)) for i in range(152)]
    )
    score = toxicity.fit_toxicity_model(
        documents, with_conflicting_columns(labels)
    ).score("text")
    benign_text = generate_text(0.5, 30_000)
    scores = evaluate_column(
        spark,
        score,
        [
            make_toxic_text(-1).upper(),
            f"{benign_text} {make_toxic_text(-2) * 8}",
            benign_text,
            *EDGE_CASE_TEXTS,
        ],
    )
    assert min(scores[:2]) > 0.7 and 0 <= min(scores) and max(scores[2:]) < 0.3


# Synthetic insults that are three, two and one bytes long.
@pytest.mark.parametrize("insult", ["zub", "ž", "q"])
def test_detects_short_insult(spark, insult):
    def make_text_with_word(seed, word):
        return " ".join(
            f"{generate_text(f'{seed}/{part}', 15)} {word}" for part in range(3)
        )

    rows = [(i, make_text_with_word(i, "oak" if i % 3 else insult)) for i in range(150)]
    labels = make_df(
        spark, "doc_id long, toxic int", [(i, int(i % 3 == 0)) for i in range(150)]
    )
    score = toxicity.fit_toxicity_model(make_documents_df(spark, rows), labels).score(
        "text"
    )
    texts = [
        make_text_with_word(-1, word)
        for word in (insult, "oak", f"{insult}ble", f"ra{insult}")
    ]
    toxic_score, *benign_scores = evaluate_column(spark, score, texts)
    assert toxic_score > 0.7 and max(benign_scores) < 0.3


def test_toxicity_model_is_accurate_on_holdout(spark, large_sample_dir):
    holdout = get_labeled_holdout(spark, queries.toxicity_scores, large_sample_dir)
    positive_rates = holdout.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01


def test_chunks_overlap_and_cover_the_whole_text():
    text = generate_text(0, 500).encode()
    chunks = [chunk.tobytes() for chunk in quality.chunk_texts([text]).values]
    spans = (text[start : start + quality.FILTER_BYTES] for start in range(len(text)))
    assert all(any(span in chunk for chunk in chunks) for span in spans)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([0, 1, 1])
    network = quality.QualityNetwork(
        *(layer.astype(float) for layer in quality.QualityNetwork.untrained(rng))
    )
    chunks = quality.chunk_texts(
        [generate_text(0, 150).encode(), b"short", generate_text(1, 60).encode()]
    )

    def compute_loss(name, delta):
        log_odds = network._replace(**{name: getattr(network, name) + delta}).log_odds(
            chunks
        )
        return np.mean(np.logaddexp(0, log_odds) - targets * log_odds)

    for name, gradient in network.gradient(chunks, targets)._asdict().items():
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        finite_difference = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert finite_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_quality_model_is_accurate_on_holdout(spark, large_sample_dir):
    holdout = get_labeled_holdout(spark, queries.quality_scores, large_sample_dir)
    positive_rates = holdout.groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.05


@pytest.mark.parametrize(
    "fit", [toxicity.fit_toxicity_model, quality.fit_quality_model]
)
def test_scores_are_valid_with_edge_case_texts_and_few_labels(spark, fit):
    documents = with_conflicting_columns(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    )

    def fit_and_score(*labels):
        rows = [(i, label, label) for i, label in enumerate(labels)]
        model = fit(
            documents, make_df(spark, "doc_id long, toxic int, quality int", rows)
        )
        return set(evaluate_column(spark, model.score("text"), EDGE_CASE_TEXTS))

    assert fit_and_score() == {0.5} and fit_and_score(1, None, 7) == {1.0}
    assert all(0 <= score <= 1 for score in fit_and_score(0, 1, None, 0, 1))
