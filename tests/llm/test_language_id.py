"""Test the language ID network's gradients against finite differences, and its predictions on held-out text."""

import numpy as np
import pytest

from slotdraw.llm import queries
from slotdraw.llm.byte_cnn import ByteCnn
from slotdraw.llm.language_id import LanguageIdentifier
from slotdraw.sources.tables import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows

LABELLED_TEXTS = [
    (generate_text(seed, 40, language), language)
    for language in SYLLABLES
    for seed in range(40)
]


def fit(spark, rows, **options):
    return LanguageIdentifier.fit(
        with_extra_columns(
            create_local_df(spark, rows, "text string, lang string"), "draw"
        ),
        **options
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return fit(
        spark,
        [*LABELLED_TEXTS, (None, "west"), ("123", "west"), (generate_text(0, 9), None)],
        steps=80,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        *(weight.astype(float) for weight in ByteCnn.untrained(3, rng, 2))
    )
    windows = rng.integers(97, 103, size=(5, 9))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -network.log_probabilities(windows)[np.arange(5), labels].mean()

    for weight, gradient in zip(network, network.gradients(windows, labels)):
        for index in np.argsort(-abs(gradient), axis=None)[:3]:
            base_loss = compute_loss()
            weight.flat[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], rel=1e-3
            )


def test_identifies_unseen_texts_using_all_windows(spark, identifier):
    cases = [
        (language, generate_text(seed, 12, language))
        for language in SYLLABLES
        for seed in range(100, 120)
    ]
    cases.append(
        (
            "south",
            generate_text(1, 200, "north") + " " + generate_text(1, 3000, "south"),
        )
    )
    result = identifier.identify(
        make_documents(spark, enumerate(text for _, text in cases))
    )
    assert identifier.languages == sorted(SYLLABLES)
    assert_same_rows(
        result.select("doc_id", "lang_pred"),
        enumerate(language for language, _ in cases),
    )


def test_multilingual_text_gets_dominant_language_and_is_kept(spark, identifier):
    docs = make_documents(
        spark,
        [
            (
                1,
                " ".join(
                    [
                        generate_text(1, 400, "north"),
                        generate_text(1, 350, "south"),
                        generate_text(1, 200, "east"),
                    ]
                ),
            )
        ],
    )
    result = identifier.identify(docs).first()
    assert (
        result.lang_pred == "north"
        and 0.35 < result.score < 0.5
        and result.confidence > 0.9
    )
    assert identifier.keep_identified(docs).count() == 1


def test_texts_without_letters_are_undetermined_and_rejected(spark, identifier):
    docs = with_extra_columns(
        make_documents(spark, edge_case_rows()), "score", "lang_pred"
    )
    result = identifier.identify(docs).collect()
    assert [(row.doc_id, row.text) for row in result] == edge_case_rows()
    has_letter = [any(map(str.isalpha, row.text or "")) for row in result]
    assert (
        [row.lang_pred != "und" for row in result]
        == [0 < row.score <= 1 for row in result]
        == has_letter
    )
    expected = [
        row for row, should_keep in zip(docs.collect(), has_letter) if should_keep
    ]
    assert identifier.keep_identified(docs, min_confidence=0).collect() == expected


def test_rejects_unwanted_languages_and_low_confidence_predictions(spark, identifier):
    docs = make_documents(
        spark,
        [
            (doc_id, generate_text(200, 30, language))
            for doc_id, language in enumerate(SYLLABLES)
        ],
    )
    assert_same_rows(
        identifier.keep_identified(docs, wanted=["south"]).select("doc_id"), [(1,)]
    )
    assert (
        identifier.keep_identified(
            make_documents(spark, [(1, "字")]), min_confidence=0.99
        ).collect()
        == []
    )


def test_fit_is_invariant_to_row_order_and_duplicates(spark):
    model_a, model_b = (
        fit(spark, rows, steps=3) for rows in (LABELLED_TEXTS, 2 * LABELLED_TEXTS[::-1])
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_small_sample_keeps_rare_languages(spark):
    rows = [(generate_text(seed, 9), "north") for seed in range(3000)] + [
        (generate_text(0, 9, "east"), "east")
    ]
    assert fit(spark, rows, sample_size=20, steps=1).languages == ["east", "north"]


def test_empty_training_set_and_empty_input(spark, identifier):
    untrained = fit(spark, [])
    docs = make_documents(spark, [(1, "word"), (2, None)])
    assert_same_rows(
        untrained.identify(docs).drop("text"), [(1, "und", 0, 0), (2, "und", 0, 0)]
    )
    assert_same_rows(untrained.keep_identified(docs), [(1, "word")])
    assert identifier.identify(make_documents(spark, [])).collect() == []


def test_held_out_accuracy_on_shared_documents(spark, shared):
    languages = {row["doc_id"]: row["lang"] for row in shared.rows("documents")}
    result = queries.document_languages(spark, shared.folder).collect()
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in result if row.held_out
    ]
    assert (
        len(result) == len(languages)
        and len(is_correct) > 150
        and np.mean(is_correct) > 0.98
    )
