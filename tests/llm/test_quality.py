"""Tests for quality metrics against a pure-Python implementation, and for filter decisions against labels."""

import math
import random
import re
import unicodedata
from collections import Counter

import pytest

from firmatlas.llm import queries
from firmatlas.llm.quality import (
    LanguageReference,
    drop_low_quality,
    evaluate_quality,
    fit_language_references,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_labelled_corpus, get_executed_plan
from tests.support.rows import assert_same_rows, collect_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def class_counts(text):
    def classify_char(char):
        category = unicodedata.category(char)
        conditions = [
            char in " \t\n\v\f\r",
            category in ("Ll", "Lo", "Lm") or category[0] == "M",
            char in "#*$%&|<>",
        ]
        conditions += [
            category in ("Lu", "Lt"),
            category[0] == "N",
            char in ".,;:!?'\"¡¿…。、，()" or category in ("Pd", "Pi", "Pf"),
        ]
        return [*conditions, True].index(True)

    counts = Counter(map(classify_char, text))
    return [counts[class_id] for class_id in range(7)]


def distance(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    return math.sqrt(
        sum(
            x * math.log2(2 * x / (p + q))
            for p, q in zip(observed_probs, reference_probs)
            for x in (p, q)
            if x
        )
        / 2
    )


def generate_prose(rng, num_words, common=("the", "of", "and", "to", "a")):
    def generate_word():
        if rng.random() < 0.4:
            return rng.choice(common)
        return "".join(rng.choices("etaoinshr", k=rng.randrange(4, 9)))

    return " ".join(generate_word() for _ in range(num_words)).capitalize() + "."


def test_metrics_for_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c d",
        "x\nx\n \n \nx\r\ny\n\n",
        "The the THE of",
        "no " * 100_000,
    ]
    texts += [" ".join(rng.choices("abc\n", k=rng.randrange(80))) for _ in range(40)]
    class_shares = [0.2, 0.6, 0.1, 0.05, 0.0, 0.04, 0.01]
    reference = LanguageReference(
        "en", class_shares, ["the", "a", "end,"], [0.2, 0.1, 0.1, 0.6]
    )
    result = evaluate_quality(
        make_labelled_corpus(spark, [(text, "en") for text in texts]), [reference]
    )
    assert_same_rows(
        result.select(*BASE_COLUMNS),
        [(i, *compute_base_metrics(text)) for i, text in enumerate(texts)],
    )
    for doc_id, char_distance, word_distance in collect_rows(
        result, "doc_id", "char_distance", "word_distance"
    ):
        text, words = texts[doc_id], split_words(texts[doc_id])
        common_word_counts = [words.count(word) for word in reference.words]
        assert char_distance == (
            pytest.approx(distance(class_counts(text), reference.class_shares))
            if text
            else None
        )
        histogram = [*common_word_counts, len(words) - sum(common_word_counts)]
        assert word_distance == (
            pytest.approx(distance(histogram, reference.word_shares)) if words else None
        )


def test_references_count_every_text_and_break_ties_lexicographically(spark):
    rows = [
        ("b b a a Lengthy", "xx"),
        ("c 1!", "xx"),
        (None, "xx"),
        ("too few", "yy"),
        ("unlabelled " * 9, None),
    ]
    (reference,) = fit_language_references(
        make_labelled_corpus(spark, rows), common_words=3, min_words=3
    )
    assert (reference.lang, reference.words) == ("xx", ["a", "b", "1!"])
    assert reference.word_shares == pytest.approx([2 / 7, 2 / 7, 1 / 7, 2 / 7])
    assert reference.class_shares == pytest.approx(
        [count / 19 for count in (5, 11, 0, 1, 1, 1, 0)]
    )


def test_drops_divergent_documents_unless_too_short_to_score_or_missing_reference(
    spark,
):
    rng = random.Random(2)
    passing_rows = [
        (generate_prose(rng, size), "en") for size in [50, 60, 5000] + [300] * 20
    ]
    passing_rows += [
        passing_rows[0],
        (generate_prose(rng, 300), None),
        (generate_prose(rng, 300).upper(), "rare"),
    ]
    passing_rows += [
        (generate_prose(rng, 60, common=("zu", "und", "der", "die")), "en")
    ]
    failing_texts = [
        generate_prose(rng, 300).upper(),
        generate_prose(rng, 300).replace(" ", " | "),
        generate_prose(rng, 49),
    ]
    failing_texts += [
        generate_prose(rng, 600, common=("zu", "und", "der", "die")),
        passing_rows[3][0] * 2,
        None,
    ]
    docs = make_labelled_corpus(
        spark,
        passing_rows
        + [(text, "en") for text in failing_texts]
        + [(failing_texts[0], None)],
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert sorted(collect_rows(filtered, "doc_id")) == [
        (doc_id,) for doc_id in range(len(passing_rows))
    ]


def test_sample_corpus_matches_labels_without_python_udfs_or_shuffle(spark, sample):
    result = queries.quality_verdicts(spark, sample.folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result))
    rows = {row.doc_id: row for row in result.collect()}
    for doc_id, text in collect_rows(
        queries.read_documents(spark, sample.folder), "doc_id", "text"
    ):
        assert rows[doc_id][:7] == (doc_id, *compute_base_metrics(text))
    labels = collect_rows(
        spark.read.parquet(f"{sample.folder}/labels.parquet"), "doc_id", "quality"
    )
    confusion_matrix = Counter(
        (label, rows[doc_id].kept)
        for doc_id, label in labels
        if not rows[doc_id].base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )


def test_empty_table(spark):
    assert drop_low_quality(make_labelled_corpus(spark, [])).count() == 0
