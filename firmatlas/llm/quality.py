"""Quality filters that compare document histograms with per-language references, using only built-in Spark functions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.expressions import nested_literal, let, sanitized_text
from firmatlas.operators.ranking import top_per_group

# Word delimiters other than the space character.
NON_SPACE_WHITESPACE = "\t\n\v\f\r"
# There are seven character classes: whitespace, lowercase or caseless letters, the four below, and all others.
PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
RARE_CHAR_CLASSES = (
    r"#*$%&|<>",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:!?'"¡¿…。、，\p{Pd}\p{Pi}\p{Pf}()""",
)
WHITE_SPACE_CLASS, SYMBOL_CLASS = 0, 2
NUM_CHAR_CLASSES = len(RARE_CHAR_CLASSES) + 3
# Function words are short. Putting longer words in the "other" bin keeps the aggregated vocabulary small.
MAX_COMMON_WORD_LENGTH = 6
MAX_LANGUAGES = 2000
REFERENCES_TYPE = "array<struct<lang:string,class_shares:array<double>,words:array<string>,word_shares:array<double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common word distributions. The last word bin covers all other words."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are base-2 Jensen-Shannon distances, ranging from 0 to 1.

    A distance check is skipped for histograms with fewer than ``min_chars_judged`` characters or
    ``min_words_judged`` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.27
    max_word_distance: float = 0.3
    min_chars_judged: int = 200
    min_words_judged: int = 64


def _normalize_whitespace(text: Column) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        NON_SPACE_WHITESPACE,
        text,
    )


def _words(normalized: Column) -> Column:
    return F.array_remove(F.split(normalized, " "), "")


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda bins: F.concat(
            bins.cast("array<double>"), F.array(total - _array_sum(bins))
        ),
    )


def _char_class_histogram(normalized: Column) -> Column:
    """Count characters per class. Spaces and plain letters are stripped first, so few characters are rescanned."""

    def count_classes(non_space: Column) -> Column:
        def build_counts(remaining: Column) -> Column:
            rare_counts = (
                _count_chars(remaining, char_class) for char_class in RARE_CHAR_CLASSES
            )
            return F.array(
                F.length(normalized) - F.length(non_space),
                F.length(non_space) - F.length(remaining),
                *rare_counts,
            )

        return let(
            F.regexp_replace(non_space, f"[a-z]+|[{PLAIN_LETTERS}]", ""), build_counts
        )

    return _append_remainder(
        let(F.replace(normalized, F.lit(" ")), count_classes), F.length(normalized)
    )


def _word_histogram(words: Column, matches: Column, vocabulary: Column) -> Column:
    """Return the count of each ``vocabulary`` word, followed by the count of all other words.

    ``matches`` must include every occurrence of a vocabulary word, and may also include other words.
    """
    counts = F.transform(
        vocabulary, lambda word: F.size(matches) - F.size(F.array_remove(matches, word))
    )
    return _append_remainder(counts, F.size(words))


def jensen_shannon_distance(counts: Column, reference_probs: Column) -> Column:
    """Return the distance between a histogram and a distribution over the same bins, or null for an empty histogram."""

    def bin_divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(prob == 0, 0.0).otherwise(prob * F.log2(2 * prob / (p + q)))
                for prob in (p, q)
            )
            / 2
        )

    def compute_distance(bins: Column) -> Column:
        observed_probs = let(
            _array_sum(bins),
            lambda total: F.transform(bins, lambda count: F.try_divide(count, total)),
        )
        return F.sqrt(
            F.abs(
                _array_sum(F.zip_with(observed_probs, reference_probs, bin_divergence))
            )
        )

    return let(counts, compute_distance)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^ {NON_SPACE_WHITESPACE}]")
    )
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_duplicate_positions(trigram: Column, index: Column) -> Column:
            next_trigram = F.get(sorted_trigrams, index + 1)
            is_duplicate = reduce(
                and_,
                (
                    trigram[f"word_{offset}"] == next_trigram[f"word_{offset}"]
                    for offset in (2, 1, 0)
                ),
            )
            return F.when(
                is_duplicate,
                F.array(
                    *(
                        entry["at"] + offset
                        for entry in (trigram, next_trigram)
                        for offset in range(3)
                    )
                ),
            )

        return F.size(
            F.array_distinct(
                F.flatten(
                    F.array_compact(
                        F.transform(sorted_trigrams, get_duplicate_positions)
                    )
                )
            )
        )

    n_trigrams = F.size(words) - 2
    shifted = (
        F.slice(words, offset + 1, n_trigrams).alias(f"word_{offset}")
        for offset in range(3)
    )
    trigrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("at"))
    return F.when(
        n_trigrams > 1, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def fit_language_references(
    docs: DataFrame, common_words: int = 24, min_words: int = 2000
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` with at least ``min_words`` words across its documents, in a single scan."""

    def extract_stats(normalized: Column) -> Column:
        def add_totals(words: Column) -> Column:
            totals = F.array_append(
                _char_class_histogram(normalized).cast("array<int>"), F.size(words)
            )
            # Prepend an empty placeholder word per total, so one aggregation sums both totals and word counts.
            return F.struct(
                totals.alias("totals"),
                F.concat(F.lit([""] * (NUM_CHAR_CLASSES + 1)), words).alias("words"),
            )

        return let(_words(normalized), add_totals)

    labelled = docs.filter(F.col("lang").isNotNull())
    doc_stats = labelled.select(
        F.col("lang").cast("string"),
        F.inline(F.array(let(_normalize_whitespace(sanitized_text()), extract_stats))),
    )
    words = doc_stats.select(
        "lang", "totals", F.posexplode("words").alias("at", "word")
    )
    counts = words.filter(F.length("word") <= MAX_COMMON_WORD_LENGTH).selectExpr(
        "lang",
        "word",
        "if(word = '', at, -1) AS total_no",
        "if(word = '', totals[at], 1) AS n",
    )
    counts = counts.groupBy("lang", "total_no", "word").agg(F.sum("n").alias("n"))
    rows_per_language = NUM_CHAR_CLASSES + 1 + common_words
    max_rows = MAX_LANGUAGES * rows_per_language
    rows = top_per_group(
        counts, ["lang"], [F.desc("total_no"), F.desc("n"), "word"], rows_per_language
    ).take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"the lang column holds more than {MAX_LANGUAGES} languages")

    totals = defaultdict(list)
    word_counts = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (row.lang, row.total_no, row.position)):
        if row.total_no < 0:
            word_counts[row.lang][row.word] = row.n
        else:
            totals[row.lang].append(row.n)
    return [
        LanguageReference(
            lang,
            [count / sum(class_counts) for count in class_counts],
            list(word_counts[lang]),
            [
                count / n_words
                for count in (
                    *word_counts[lang].values(),
                    n_words - sum(word_counts[lang].values()),
                )
            ],
        )
        for lang, (*class_counts, n_words) in totals.items()
        if n_words >= max(min_words, 1)
    ]


def _compute_metrics(
    text: Column, references: Column, common_words: list[str]
) -> Column:
    def build_metrics(words: Column, class_counts: Column) -> Column:
        def compute_word_distances(matches: Column) -> Column:
            def distance_to(reference: Column) -> Column:
                return jensen_shannon_distance(
                    _word_histogram(words, matches, reference["words"]),
                    reference["word_shares"],
                )

            return F.transform(references, distance_to)

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - class_counts[WHITE_SPACE_CLASS],
            "n_symbols": class_counts[SYMBOL_CLASS],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_chars": F.length(text),
        }
        char_distances = F.transform(
            references,
            lambda reference: jensen_shannon_distance(
                class_counts, reference["class_shares"]
            ),
        )
        matches = F.filter(words, lambda word: word.isin(common_words))
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.array_min(char_distances).alias("char_distance"),
            F.array_min(let(matches, compute_word_distances)).alias("word_distance"),
        )

    def analyze_text(normalized: Column) -> Column:
        return let(
            _words(normalized),
            lambda words: let(
                _char_class_histogram(normalized),
                lambda class_counts: build_metrics(words, class_counts),
            ),
        )

    return let(_normalize_whitespace(text), analyze_text)


def _exceeds_divergence_limit(
    distance: Column,
    max_distance: float,
    sample_size: Column,
    min_size: int,
    n_bins: int,
) -> Column:
    """Check whether the divergence exceeds its limit by more than twice the amount expected from sampling noise."""
    sampling_noise = F.try_divide(F.lit((n_bins - 1) / (8 * math.log(2))), sample_size)
    return F.coalesce(
        (sample_size >= min_size)
        & (distance * distance > max_distance**2 + 2 * sampling_noise),
        F.lit(False),
    )


def quality_report(
    references: Sequence[LanguageReference], rules: QualityRules = QualityRules()
) -> Column:
    """Build a struct of quality metrics and flags from ``text`` and ``lang``. See :func:`evaluate_quality`."""
    n_word_bins = max(
        (len(reference.word_shares) for reference in references), default=1
    )

    def add_quality_flags(metrics: Column) -> Column:
        n_chars = metrics["n_chars"]
        n_words = metrics["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        is_char_outlier = _exceeds_divergence_limit(
            metrics["char_distance"],
            rules.max_char_distance,
            n_chars,
            rules.min_chars_judged,
            NUM_CHAR_CLASSES,
        )
        is_word_outlier = _exceeds_divergence_limit(
            metrics["word_distance"],
            rules.max_word_distance,
            n_words,
            rules.min_words_judged,
            n_word_bins,
        )
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~(base_failed | is_char_outlier | is_word_outlier)
        )

    all_references = nested_literal(
        [asdict(reference) for reference in references], REFERENCES_TYPE
    )
    lang = F.col("lang").cast("string")
    matching_references = F.filter(
        all_references, lambda reference: lang.isNull() | (reference["lang"] == lang)
    )
    common_words = sorted(
        {word for reference in references for word in reference.words}
    )
    return let(
        let(
            sanitized_text(),
            lambda text: _compute_metrics(text, matching_references, common_words),
        ),
        add_quality_flags,
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate every row of ``doc_id``, ``text`` and ``lang``, including duplicates, without a shuffle.

    The output has the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
    ``n_chars``, plus ``char_distance`` and ``word_distance`` from the language's reference. ``base_failed`` flags
    documents that are too short or repetitive, and ``kept`` flags those that pass both the base rules and the
    distance checks.

    A null text is treated as empty: it has null distances and fails. A null ``lang`` is compared with the nearest
    reference. A language without a reference has null distances, and only the base rules apply to it.
    """
    return docs.select("doc_id", F.inline(F.array(quality_report(references, rules))))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep the rows that pass the quality rules, using references fitted on ``docs``. All columns are preserved."""
    return docs.filter(quality_report(fit_language_references(docs), rules)["kept"])
