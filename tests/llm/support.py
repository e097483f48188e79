"""Synthetic corpora and helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import table

# Synthetic edge cases covering nulls, whitespace, Unicode, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\x0b\x0c ",
    "x",
    "  two  words  ",
    "It's THE end, isn't it?  We'll see.\n\n\nI'M sure'd 'S ''s",
    "Déjà vu, e\u0301 ΣΊΣΥΦΟΣ İstanbul straße\u00a0 x\u2003\u3000y \u00a0z \u0085w",
    "日本語のテキスト、句読点。 😀👩‍👩‍👧 \U0010ffff",
    "nul\x00byte \x00\x00 \x1c\x1f \ufeff\ufffd ▁mark▁▁ ",
    "<|endoftext|> <s> </s> <unk><|startoftext|>a.b,c",
    "12345 67.89 1,000 ٣٤ ½ ---- $$$ &&& <b>|#*%",
    "tail \n",
]
# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "id key size group spans kept ids start length score prediction n_words n_tokens component_id host path rule "
    "listed vector license found window bucket offset row_key lang_pred"
).split()


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition corpus with conflicting columns. IDs count up from 0 unless ``ids`` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts)
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).repartition(3, "doc_id")
    )


def make_labelled_corpus(
    spark: SparkSession, rows: Iterable[tuple[str | None, str | None]]
) -> DataFrame:
    rows_with_ids = ((doc_id, text, lang) for doc_id, (text, lang) in enumerate(rows))
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, lang string", rows_with_ids)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
