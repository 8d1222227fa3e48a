"""Test the CRF against brute-force enumeration of label sequences, and its accuracy on held-out texts."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from tests.support.rows import column, make_df, collect_by_key
from tillwatch.llm.kernels.crf import (
    forward_backward,
    compute_gradients,
    tokenise_words,
)
from tillwatch.llm.language_id import (
    LanguageSettings,
    identify_languages,
    filter_by_language_score,
    language_spans,
    train_language_model,
)

LABELLED_SCHEMA = "text string, lang string"
LANGUAGES = ("de", "en", "ru")
FAST_SETTINGS = LanguageSettings(sample_documents=20, steps=40)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(make_text(60, n, lang), lang) for n in range(50) for lang in LANGUAGES]
    return make_df(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, "xx"), ("123 ?", "yy"), (make_text(9, 1), None), *rows[:5]],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_SETTINGS)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3])
    potentials = rng.random((12, 3))
    transitions = rng.standard_normal((3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for chain in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = [np.array(path, int) for path in product(range(3), repeat=len(chain))]
        weights = np.array(
            [
                potentials[chain, p].prod() * np.exp(transitions[p[:-1], p[1:]].sum())
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[chain, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    assert np.allclose(forward_backward(potentials, lengths, transitions)[0], marginals)
    _, transition_gradients = compute_gradients(
        potentials, lengths, transitions, truth=np.zeros(12, int)
    )
    assert np.allclose(transition_gradients, np.diag([8, 0, 0]) - transition_counts)


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [*LANGUAGES] * 40
    texts = [
        make_text(3 + n, f"unseen {n}", lang).title() for n, lang in enumerate(labels)
    ]
    assert model.languages == LANGUAGES
    assert (
        column(
            identify_languages(make_documents_df(spark, texts), model),
            "lang_pred",
            "doc_id",
        )
        == labels
    )


def test_labels_every_word_of_long_code_switched_text(spark, model):
    parts = [
        make_text(20_000, 1, "en"),
        make_text(12, 2, "ru"),
        make_text(60_000, 3, "de"),
    ]
    docs = make_documents_df(spark, [" 😀 ".join(parts), None])
    starts = np.cumsum([0, *(len(part) + 3 for part in parts)]).tolist()
    expected = [
        {"start": start, "end": start + len(part), "lang": lang}
        for start, part, lang in zip(starts, parts, ("en", "ru", "de"))
    ]
    assert column(language_spans(docs, model), "spans", "doc_id") == [expected, []]
    prediction = collect_by_key(identify_languages(docs, model), "doc_id")[0]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "de",
        pytest.approx(0.75, abs=0.02),
    )


def test_learned_transitions_favour_same_language(model):
    assert (model.tagger.transitions.argmax(axis=1) == np.arange(3)).all()


def test_training_ignores_row_order_and_duplicates(labelled, model):
    retrained = train_language_model(
        labelled.union(labelled).repartition(3), FAST_SETTINGS
    )
    assert np.array_equal(retrained.tagger.weights, model.tagger.weights)


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    monolingual_rows = [
        (1, make_text(20, 1)),
        (1, make_text(20, 1)),
        (None, make_text(20, 2, "ru")),
    ]
    no_letter_rows = [(2, None), (3, ""), (4, "12 + 3 😀"), (5, "\u0301")]
    multilingual_row = (6, " ".join(make_text(30, 1, lang) for lang in LANGUAGES))
    docs = with_conflicting_columns(
        make_df(
            spark, DOCS_SCHEMA, [*monolingual_rows, *no_letter_rows, multilingual_row]
        ),
        "score",
        "verdict",
    )
    undetermined_df = identify_languages(docs, model).filter(
        "lang_pred = 'und' AND score = 0"
    )
    assert collect_multiset(undetermined_df.select("doc_id", "text")) == Counter(
        no_letter_rows
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and collect_multiset(
        filtered_df.select("doc_id", "text")
    ) == Counter(monolingual_rows)
    assert_conflicting_columns_preserved(undetermined_df)


def test_handles_empty_input_and_single_language_training_data(spark):
    docs = make_documents_df(spark, ["some words"])
    for rows, expected in ([], ("und", 0.0)), ([("a", "en")], ("en", 1.0)):
        model = train_language_model(
            make_df(spark, LABELLED_SCHEMA, rows), FAST_SETTINGS
        )
        assert identify_languages(docs, model).select(
            "lang_pred", "score"
        ).collect() == [expected]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_prediction_matches_expected_word_share_over_all_label_sequences(spark, model):
    texts = [
        " ".join(make_text(2, n, lang) for lang in pair)
        for n, pair in enumerate(product(LANGUAGES, repeat=2))
    ]
    predictions = collect_by_key(
        identify_languages(make_documents_df(spark, texts), model), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        words = tokenise_words([text.encode()])
        tagger = model.tagger
        scores = tagger.scores(
            *tagger.features(words.units, words.starts, words.ends, words.hashes()), 4
        )
        paths = np.array(list(product(range(3), repeat=4)))
        path_scores = scores[np.arange(4), paths].sum(axis=1) + tagger.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        shares = (
            np.exp(path_scores)
            @ np.eye(3)[paths].mean(axis=1)
            / np.exp(path_scores).sum()
        )
        assert predictions[doc_id]["lang_pred"] == LANGUAGES[shares.argmax()]
        assert predictions[doc_id]["score"] == pytest.approx(shares.max())


def test_training_does_not_truncate_long_texts(spark):
    rows = [(f"{'1 ' * 50_000} {make_text(300, 1, lang)}", lang) for lang in LANGUAGES]
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, rows), FAST_SETTINGS)
    unseen_df = make_documents_df(spark, [make_text(30, 2, lang) for lang in LANGUAGES])
    assert (
        tuple(column(identify_languages(unseen_df, model), "lang_pred", "doc_id"))
        == LANGUAGES
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(
            make_df(spark, LABELLED_SCHEMA, rows), LanguageSettings(max_languages=2)
        )
