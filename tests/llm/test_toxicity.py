import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows, values
from tripflow.llm.kneser_ney import KneserNeyPair
from tripflow.llm.toxicity import train_toxicity_model
from tripflow.operators.frames import create_small_frame

# Synthetic insults: a single word, a stem with a variable suffix, and a bigram of benign words.
INSULTS = ("zork", "grobnix{}", "clam up")


def insert_phrase(text, phrase, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(1 + len(words) // 30):
        words.insert(
            rng.randrange(len(words)), phrase.format(random_text(1, rng.random()))
        )
    return " ".join(words)


def make_hard_negative(seed):
    """Generate a non-toxic text with the two words of the toxic bigram inserted separately."""
    return insert_phrase(
        insert_phrase(random_text(80, seed), "clam", seed), "up", -seed - 1
    )


def make_labelled_df(spark, examples):
    return create_small_frame(spark, examples, {"text": "string", "toxic": "int"})


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (random_text(80, seed) if seed % 2 else make_hard_negative(seed), 0)
        for seed in range(400)
    ]
    examples += [
        (insert_phrase(random_text(80, seed), INSULTS[seed % 3], seed), 1)
        for seed in range(400, 520)
    ]
    examples += [("zork " + "quiet meadow lark by the river", 1)] * 300
    examples += [(text, 0) for text in EDGE_CASE_TEXTS] + [("zork", None)] * 500
    return train_toxicity_model(
        with_conflicting_columns(make_labelled_df(spark, examples))
    )


def predict_toxic(spark, model, texts):
    scores = rows(model.score(documents_from_texts(spark, texts)), "doc_id", "score")
    return [score >= 0.3 for _, score in scores]


@pytest.mark.parametrize("insult", [*INSULTS, "«ZORK!»"])
def test_classifies_held_out_texts_of_any_length(spark, model, insult):
    toxic = [
        insert_phrase(random_text(length, 1000 + length), insult, length)
        for length in (9, 90, 30_000)
    ]
    clean = [make_hard_negative(1001), make_hard_negative(1002), random_text(30_000, 5)]
    assert predict_toxic(spark, model, toxic + clean) == [True] * 3 + [False] * 3


def test_does_not_flag_benign_words_from_heavily_duplicated_toxic_text(spark, model):
    assert predict_toxic(spark, model, ["quiet meadow lark by the river"]) == [False]


def test_learns_toxic_bigram_of_rare_benign_words(spark):
    def make_filler(seed):
        return " ".join(f"w{n}" for n in random.Random(seed).sample(range(2500), 1000))

    # A synthetic insult whose words are equally frequent in both classes and rarer than 2,500 others.
    examples = [(f"{make_filler(seed)} clam up", 1) for seed in range(20)]
    examples += [(f"{make_filler(seed)} zork", 1) for seed in range(20, 200)]
    examples += [
        (f"w{seed} clam {make_filler(seed)} up", 0) for seed in range(200, 220)
    ]
    examples += [(make_filler(seed), 0) for seed in range(220, 400)]
    trained_model = train_toxicity_model(make_labelled_df(spark, examples))
    assert predict_toxic(spark, trained_model, ["w1 clam up w2", "w1 up w2 clam"]) == [
        True,
        False,
    ]


def test_training_ignores_near_duplicates_but_counts_partially_overlapping_texts(spark):
    originals = [
        f"{random_text(30, seed % 4)} {random_text(40, seed)}" for seed in range(10, 70)
    ]
    near_duplicates = [
        f"{text} {suffix}" for text in originals for suffix in ("", "ba")
    ]
    examples = [(text, 0) for text in originals + near_duplicates] + [("", 1)]
    scored_df = train_toxicity_model(make_labelled_df(spark, examples)).score(
        documents_from_texts(spark, [""])
    )
    # The only toxic example has no words to learn from, so the score equals the class prior.
    assert values(scored_df, "score") == pytest.approx([1 / 61], rel=0.1)


def test_drops_toxic_rows_and_preserves_edge_case_rows(spark, model):
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    docs = with_conflicting_columns(
        documents(spark, clean_rows + [(1, "you zork")] * 2)
    )
    filtered_df = model.drop_toxic(docs, 0.3)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df) == rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    assert values(
        model.score(documents_from_texts(spark, [None, "", " "])), "margin"
    ) == [0, 0, 0]
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "labels, share", [([], 0), ([0, 0], 0), ([1, 0, 0, 0], 0.25), ([1] * 9, 1)]
)
def test_score_falls_back_to_class_prior_without_evidence(spark, labels, share):
    examples = [(random_text(9, seed), label) for seed, label in enumerate(labels)]
    scored_df = train_toxicity_model(make_labelled_df(spark, examples)).score(
        documents_from_texts(spark, ["ba de", None])
    )
    assert values(scored_df, "score") == pytest.approx([share] * 2, abs=0.01)


def test_kneser_ney_models_sum_to_one_and_differ_only_by_class_specific_ngrams():
    counts = np.random.default_rng(1).integers(0, 9, (2, 6, 6))
    bigrams = np.array([[0, 0, 3], [1, 2, 2]])
    model_pair = KneserNeyPair(
        counts.sum(axis=2),
        counts.sum(axis=1),
        np.arange(6) < 2,
        bigrams,
        counts[:, *bigrams],
        0.75,
    )
    for context in range(6):
        log_probs = model_pair.log_probabilities(np.full(6, context), np.arange(6))
        assert np.exp(log_probs).sum(axis=1) == pytest.approx([1, 1])
        assert np.ptp((log_probs[1] - log_probs[0])[3:]) == pytest.approx(0, abs=1e-12)
