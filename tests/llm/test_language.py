"""Tests for language identification, using held-out accuracy on synthetic languages."""

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
)
from wattloom.llm.language import (
    LanguageFilters,
    identify_languages,
    fit_language_filters,
)

ALPHABETS = ["abcdefgh", "defghijk", "ghijklmn", "klmnopqr", "opqrstuv", "stuvwxyz"]
ALPHABETS += ["aeéèêçlm", "абвгдежз", "αβγδεζηθ", "日本語文字漢"]
SYLLABLES = {
    f"l{number}": [a + b for a in letters for b in letters]
    for number, letters in enumerate(ALPHABETS)
}


def make_language_rows(first_id: int, num_words: int) -> list[tuple]:
    return [
        (n, random_text(n, num_words, SYLLABLES[f"l{n % 10}"]), f"l{n % 10}")
        for n in range(first_id, first_id + 200)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    mixed_language_rows = [
        (n, f"{text}\n{random_text(n, 5, SYLLABLES['l0'])}", lang)
        for n, text, lang in make_language_rows(0, 150)
    ]
    return fit_language_filters(
        make_documents_df(
            spark,
            [
                *mixed_language_rows,
                (500, None, "l1"),
                (501, "abc", None),
                (502, "42", "digits"),
            ],
        )
    )


def test_identifies_more_than_eight_languages_despite_mixed_language_training_data(
    spark, filters
):
    held_out_rows = make_language_rows(1000, 12)
    predictions_df = identify_languages(
        make_documents_df(
            spark, [(n, text.upper(), "wrong") for n, text, _ in held_out_rows]
        ),
        filters,
    )
    assert sorted(filters.languages) == sorted(SYLLABLES)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (n, lang) for n, _, lang in held_out_rows
    ]


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, filters
):
    predictions = identify_languages(
        make_documents_df(spark, edge_case_rows()), filters
    ).collect()
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        9000,
        9001,
        9002,
        9003,
        None,
    }


def test_corrects_for_false_positives_of_saturated_bloom_filter(spark, filters):
    lang_index = filters.languages.index("l7")
    trained_bits = filters.slices[lang_index // 8] >> lang_index % 8 & 1
    saturated_bits = (np.random.default_rng(0).random(len(trained_bits)) < 0.9).astype(
        np.uint8
    )
    filter_pair = LanguageFilters(
        ("crowded", "genuine"), (saturated_bits | trained_bits << 1)[None]
    )
    text = f"{random_text(1, 200, SYLLABLES['l7'])} {random_text(2, 200)}"
    (hits,), _ = filter_pair.popcounts([text.encode()])
    assert hits[0] > hits[1]
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), filter_pair)
        .first()
        .lang_pred
        == "genuine"
    )


def test_empty_tables(spark, filters):
    assert identify_languages(make_documents_df(spark, []), filters).count() == 0
    empty_filters = fit_language_filters(make_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "word")]), empty_filters)
    ) == [(1, "und", 0.0)]
