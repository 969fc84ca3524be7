"""Tests for language identification, using synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from hearthline.llm.language_id import fit_text_classifier, identify_languages
from hearthline.llm.subword_classifier import fit_subword_classifier
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_numbered_corpus, random_text
from tests.support import get_physical_plan, collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# The languages share some syllables, so a single word is often ambiguous.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ba ko ti ne ru sa",
    "bb": "ba ko ti zé wu xo",
    "cc": "ba ko да не ру ж",
}


def make_labelled_samples(seeds, n_words):
    return [
        (random_text(seed, n_words, syllables=syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, *sample)
        for doc_id, sample in enumerate(make_labelled_samples(range(80), 100))
    ]
    return fit_text_classifier(
        corpus(
            spark,
            [*rows, (None, None, "aa"), (7, "qqq", None), rows[0]],
            LABELLED_SCHEMA,
        ),
        "lang",
    )


def predict_languages(spark, model, texts):
    return collect_tuples(
        identify_languages(make_numbered_corpus(spark, texts), model),
        "lang_pred",
        "score",
        "rejected",
    )


def test_predicts_language_of_unseen_texts(spark, model):
    texts, labels = zip(*make_labelled_samples(range(500, 560), 25))
    assert [
        (lang, rejected) for lang, _, rejected in predict_languages(spark, model, texts)
    ] == [(lang, False) for lang in labels]


def test_scores_are_calibrated_and_ambiguous_words_are_rejected(spark, model):
    texts, labels = zip(*make_labelled_samples(range(1000, 1700), 1))
    predictions, scores, rejected = map(
        np.array, zip(*predict_languages(spark, model, texts))
    )
    is_correct = predictions == np.array(labels)
    assert abs(scores.mean() - is_correct.mean()) < 0.06
    assert is_correct[~rejected].mean() > 0.93 > 0.7 > is_correct[rejected].mean()


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    assert set(predict_languages(spark, model, [None, "", " \n", "123 ?! 🙂"])) == {
        ("und", 0.0, True)
    }
    [(lang, score, rejected)] = predict_languages(spark, model, ["汉字没有空格"])
    assert lang in SYLLABLES_BY_LANGUAGE and score < 0.5 and rejected


def test_long_text_is_not_truncated(spark, model):
    text = f"{random_text(1, 100_000, syllables=SYLLABLES_BY_LANGUAGE['aa'])} {random_text(2, 500_000, syllables=SYLLABLES_BY_LANGUAGE['bb'])}"
    assert predict_languages(spark, model, [text])[0][0] == "bb"


def test_edge_case_rows_are_classified_without_a_shuffle(spark, model, capsys):
    predictions_df = identify_languages(
        corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "zéwu"), (None, "zéwu")]),
        model,
    )
    rows = predictions_df.collect()
    assert (
        len(rows) == len(EDGE_CASE_TEXTS) + 2
        and rows[-1] == rows[-2]
        and all(0 <= row.score <= 1 for row in rows)
    )
    assert "Exchange" not in get_physical_plan(predictions_df, capsys)


def test_supports_more_languages_than_dimensions():
    scripts = {
        f"l{lang_index:02d}": " ".join(
            chr(0x4E00 + 5 * lang_index + offset) for offset in range(8)
        )
        for lang_index in range(20)
    }
    texts, labels = zip(
        *(
            (random_text(seed, 40, syllables=syllables), lang)
            for seed in range(10)
            for lang, syllables in scripts.items()
        )
    )
    model = fit_subword_classifier(pa.array(texts), list(labels))
    unseen_texts = pa.array(
        [random_text(99, 30, syllables=syllables) for syllables in scripts.values()]
    )
    assert [
        model.labels[label_index]
        for label_index in model.posteriors(unseen_texts).argmax(axis=1)
    ] == list(scripts)


def test_handles_empty_tables(spark):
    model = fit_text_classifier(corpus(spark, [], LABELLED_SCHEMA), "lang")
    assert predict_languages(spark, model, []) == []
    assert predict_languages(spark, model, ["some words"]) == [("und", 0.0, True)]
