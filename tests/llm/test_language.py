"""Tests for language identification: held-out accuracy, trigram encoding and edge cases."""

import zlib

import numpy as np
import pytest

from firmatlas.llm import language, queries
from firmatlas.llm.arrays import splitmix64
from firmatlas.llm.language import (
    filter_by_language,
    identify_languages,
    fit_language_profiles,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, make_labelled_corpus
from tests.support.rows import assert_same_rows, collect_rows

# Synthetic training sentences.
LABELLED_TEXTS = [
    ("the weather in the north is nothing that they thought of", "en"),
    ("die Sonne scheint und ich sehe nicht die schönen Sachen", "de"),
    ("сегодня хорошая погода и светит солнце", "ru"),
    ("never learned", None),
    ("12345", "digits"),
    (None, "en"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(make_labelled_corpus(spark, LABELLED_TEXTS))


def test_held_out_accuracy(spark, sample):
    labels = dict(
        collect_rows(queries.read_documents(spark, sample.folder), "doc_id", "lang")
    )
    rows = queries.language_predictions(spark, sample.folder).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_trigram_encoding_matches_reference_with_small_chunks(monkeypatch):
    def encode_char(char):
        code = ord(char) if char.isalpha() else 0
        return 1 - 2 * np.unpackbits(
            splitmix64(code * 4 + np.arange(4)).view(np.uint8)
        ).astype(int)

    def encode_text(text):
        padded = f" {text.lower()} "
        trigrams = (
            chars for chars in zip(padded, padded[1:], padded[2:]) if chars[1].isalpha()
        )
        trigram_vectors = (
            np.roll(encode_char(a), 128) * np.roll(encode_char(b), 64) * encode_char(c)
            for a, b, c in trigrams
        )
        return sum(trigram_vectors, np.zeros(256))

    monkeypatch.setattr(language, "CHARS_PER_STEP", 17)
    monkeypatch.setattr(language, "TRIGRAMS_PER_STEP", 5)
    texts = EDGE_CASE_TEXTS[1:]
    assert np.array_equal(
        language._TrigramEncoder(256).bundle(texts, range(len(texts)), len(texts)),
        list(map(encode_text, texts)),
    )


def test_edge_case_texts_and_ids(spark, profiles):
    assert profiles.languages == ("de", "en", "ru")
    cases = {
        "THE NORTH": "en",
        "погода": "ru",
        "1 + 2 😀": "und",
        "": "und",
        None: "und",
    }
    cases["the " + "ich " * 300_000] = "de"
    ids = [1, 1, None, 2, 3, 4]
    result = identify_languages(make_corpus(spark, cases, ids), profiles)
    assert_same_rows(result.select("doc_id", "lang_pred"), zip(ids, cases.values()))
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result.collect())


def test_filter_drops_unknown_and_unselected_languages(spark, profiles):
    docs = make_corpus(
        spark, ["the weather", "die Sonne", "καλημέρα σε όλους", "?!", None]
    )
    assert sorted(
        collect_rows(filter_by_language(docs, profiles), "doc_id", "score")
    ) == [(0, "clash"), (1, "clash")]
    assert collect_rows(filter_by_language(docs, profiles, ["de"]), "doc_id") == [(1,)]


def test_ties_are_broken_alphabetically_by_label(spark):
    identical_docs = make_labelled_corpus(
        spark, [("same words", "b"), ("same words", "a")]
    )
    assert collect_rows(
        identify_languages(identical_docs, fit_language_profiles(identical_docs)),
        "lang_pred",
    ) == [("a",), ("a",)]


def test_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = fit_language_profiles(make_labelled_corpus(spark, []))
    assert collect_rows(
        identify_languages(make_corpus(spark, ["words"]), empty_profiles)
    ) == [(0, "und", 0.0)]
    assert identify_languages(make_corpus(spark, []), profiles).count() == 0
