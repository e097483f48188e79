"""Tests for license detection against a brute-force comparison of every template with every document."""

import random
import re

import pytest
import regex

from firmatlas.llm import queries
from firmatlas.llm.license_templates import NOTICES
from firmatlas.llm.licenses import (
    LshBanding,
    find_licenses,
    jaccard_lower_bound,
    aggregate_licenses_by_document,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    get_executed_plan,
    generate_text,
)
from tests.support.rows import assert_same_rows, collect_rows


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(rows, notices=NOTICES):
    templates = {name: list(map(shingles, texts)) for name, texts in notices.items()}
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows):
        max_containment = {
            name: max(
                len(template & doc_shingles) / len(template) for template in variants
            )
            for name, variants in templates.items()
        }
        yield from (
            (doc_id, name, score)
            for name, score in max_containment.items()
            if score >= 0.8
        )


@pytest.mark.parametrize(
    "notices",
    [NOTICES, {"MIT": NOTICES["MIT"][1:], "ISC": NOTICES["ISC"]}],
    ids=["all", "long"],
)
def test_exact_and_edited_notices_are_found_at_every_offset(spark, notices):
    rng, texts = random.Random(1), list(EDGE_CASE_TEXTS)
    for template in (text for texts in NOTICES.values() for text in texts):
        for offset in range(9):
            notice = mutate_text(rng, template, min(offset % 4, template.count(" ")))
            texts.append(
                f"{generate_text(rng, offset)} {notice.upper()}\n{generate_text(rng, offset % 3)}"
            )
    texts += [f"{generate_text(rng, 100_000)} {NOTICES['ISC'][0]}"]
    texts += ["All rights reserved. " * 20_000, "all rights are reserved"]
    assert_same_rows(
        find_licenses(make_corpus(spark, texts), notices),
        brute_force_license_matches(enumerate(texts), notices),
    )


def test_sample_corpus_matches_brute_force_without_python_udfs(spark, sample):
    result = queries.license_scan(spark, sample.folder)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result)
    )
    docs = collect_rows(queries.read_documents(spark, sample.folder), "doc_id", "text")
    licenses_by_doc = dict(collect_rows(result, "doc_id", "licenses"))
    pairs = [
        (doc_id, name)
        for doc_id, names in licenses_by_doc.items()
        for name in names.split(",")
        if name
    ]
    assert pairs and len(licenses_by_doc) == len(docs)
    assert_same_rows(pairs, [row[:2] for row in brute_force_license_matches(docs)])


def test_aggregates_licenses_across_rows_with_same_id(spark):
    docs = make_corpus(
        spark,
        ["CC BY 4.0", "CC BY 4.0", "under the MIT license", "CC BY-SA 4.0", None],
        [1, 1, 1, None, 2],
    )
    result = dict(
        collect_rows(
            aggregate_licenses_by_document(docs, find_licenses(docs)),
            "doc_id",
            "licenses",
        )
    )
    assert result == {1: ["CC-BY-4.0", "MIT"], None: ["CC-BY-SA-4.0"], 2: []}


@pytest.mark.parametrize("template_shingles", [1, 2, 3, 4, 5, 500])
def test_lsh_banding_meets_false_negative_bound(template_shingles):
    similarity = jaccard_lower_bound(template_shingles, 0.8)
    banding = LshBanding.guaranteeing(similarity, 1e-6)
    assert (1 - similarity**banding.rows) ** banding.bands <= 1e-6


def test_empty_table_and_invalid_templates(spark):
    assert find_licenses(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(make_corpus(spark, []), {"MIT": ["MIT License"]})
