"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.rows import pack_row, unpack_row


class QualityRule(NamedTuple):
    """Inclusive bounds on a metric; a text passes if its ``measure`` is within them."""

    measure: str
    lowest: float | None = None
    highest: float | None = None


PROSE_RULES = (
    QualityRule("n_words", lowest=50),
    QualityRule("mean_word_length", lowest=3, highest=12),
    QualityRule("symbols_per_word", highest=0.1),
    QualityRule("exclamations_per_word", highest=0.2),
    QualityRule("stop_word_ratio", lowest=0.05),
    QualityRule("duplicate_line_ratio", highest=0.5),
    QualityRule("bullet_line_ratio", highest=0.9),
    QualityRule("ellipsis_line_ratio", highest=0.3),
    QualityRule("repeated_word_ratio", highest=0.5),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    con del el es las los no para por se una y""".split()
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_exclamations",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeated_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_NGRAM_SIZE = 3


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row regardless of optimizer rewrites."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _shifted_arrays(values: Column, width: int) -> list[Column]:
    """Return ``width`` arrays, where array i holds element i of every sliding window."""
    n_windows = F.greatest(F.size(values) - (width - 1), F.lit(0))
    return [F.slice(values, start + 1, n_windows) for start in range(width)]


def _find_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the values that match an adjacent value after sorting; some may appear twice."""

    def pair_if_match(left: Column, right: Column) -> Column:
        return F.when(is_match(left, right), F.array(left, right))

    pairs = _evaluate_once(
        F.sort_array(values),
        lambda arr: F.zip_with(*_shifted_arrays(arr, 2), pair_if_match),
    )
    return F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))


def _candidate_repeat_starts(words: Column) -> Column:
    """Return the start offsets of n-grams that share a 32-bit hash with another n-gram.

    The hash and offset are packed into one long, since numbers sort much faster than strings.
    """

    def pack_hash_and_start(first_word: Column, start: Column) -> Column:
        ngram_hash = F.xxhash64(
            first_word, *(words[start + i] for i in range(1, _NGRAM_SIZE))
        )
        return F.shiftleft(ngram_hash, 32).bitwiseOR(start)

    packed_keys = F.transform(
        _shifted_arrays(words, _NGRAM_SIZE)[0], pack_hash_and_start
    )
    candidates = _find_duplicates(
        packed_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    starts = F.transform(candidates, lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int"))
    return F.array_distinct(starts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, comparing text to rule out hash collisions."""

    def ngram_at(start: Column) -> Column:
        text = F.concat_ws(" ", *(words[start + i] for i in range(_NGRAM_SIZE)))
        return F.struct(text.alias("text"), start.alias("start"))

    ngrams = F.transform(_candidate_repeat_starts(words), ngram_at)
    repeats = _find_duplicates(ngrams, lambda a, b: a["text"] == b["text"])
    positions = F.transform(
        repeats,
        lambda ngram: F.array(*(ngram["start"] + i for i in range(_NGRAM_SIZE))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(values, predicate))

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_exclamations": F.regexp_count(text, F.lit("!")),
            "n_stop_words": count_matching(
                words, lambda word: F.lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching(
                lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": count_matching(
                lines,
                lambda line: F.rtrim(line).endswith("...")
                | F.rtrim(line).endswith("…"),
            ),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    words = F.regexp_extract_all(text, F.lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))
    return _evaluate_once(
        F.struct(words.alias("words"), lines.alias("lines")), build_counts
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
    elif rule.measure in COUNT_COLUMNS:
        value = counts[rule.measure]
    else:
        raise ValueError(
            f"unknown measure {rule.measure!r}; choose from {[*COUNT_COLUMNS, *RATIOS]}"
        )
    return (value < F.lit(rule.lowest)) | (value > F.lit(rule.highest))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``failed_rules`` and a ``kept`` flag to every row.

    Words are split on ASCII whitespace, and blank lines are ignored. A duplicate line is identical
    to an earlier line. A repeated word is part of a trigram that occurs at least twice in the text.
    For null or empty text, all counts and ratios are 0. Rows are evaluated independently, so
    duplicate rows are preserved, and the cost per text is O(n log n) in its word count. Empty input
    returns an empty result. Other columns pass through unless an added column has the same name.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = [
            F.when(_violates_rule(rule, counts), rule.measure) for rule in rules
        ]
        failed_rules = F.filter(
            F.array(*violations).cast("array<string>"), lambda name: name.isNotNull()
        )
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    evaluated_df = pack_row(
        docs,
        verdict=_evaluate_once(_compute_text_counts(text, stop_words), evaluate_rules),
    )
    return unpack_row(
        evaluated_df.select("row", "verdict.*"), *COUNT_COLUMNS, "failed_rules", "kept"
    )
