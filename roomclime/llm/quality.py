"""Threshold-based text quality rules, compiled into a single native Spark expression."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from roomclime.functions.binding import evaluate_once

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

REPEAT_WINDOW = 5

_SYMBOLS = "#*$%&|<>"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

# Measures available to rules, as (numerator, denominator). A None denominator means a raw count.
MEASURES = {
    "words": ("n_words", None),
    "lines": ("n_lines", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """An inclusive range of acceptable values for a text quality measure.

    Texts with fewer than ``from_words`` words are exempt, as their ratios are unreliable.
    """

    measure: str
    minimum: float | None = None
    maximum: float | None = None
    from_words: int = 0

    def __post_init__(self):
        if self.measure not in MEASURES:
            raise ValueError(f"{self.measure!r} is not one of {sorted(MEASURES)}")

    def is_broken(self, get_count: Callable[[str], Column] = col) -> Column:
        """Return whether the counts violate this rule. A zero denominator is never a violation."""
        numerator, denominator = MEASURES[self.measure]
        value = (
            try_divide(get_count(numerator), get_count(denominator))
            if denominator
            else get_count(numerator)
        )
        out_of_range = (value < lit(self.minimum)) | (value > lit(self.maximum))
        return coalesce(out_of_range, lit(False)) & (
            get_count("n_words") >= self.from_words
        )


BASE_RULES = (
    QualityRule("words", minimum=10),
    QualityRule("repeat_word_ratio", maximum=0.2),
)

DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", minimum=2, maximum=12),
    QualityRule("symbol_ratio", maximum=0.1),
    QualityRule("stop_word_ratio", minimum=0.02, from_words=50),
    QualityRule("duplicate_line_ratio", maximum=0.4),
    QualityRule("words_per_line", minimum=2),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add text counts, ``broken_rules`` (the measures of violated rules) and a ``kept`` flag.

    Words are separated by ASCII whitespace. The counts are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_stop_words``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of
    an earlier line) and ``n_repeat_words`` (words in a 5-gram that is repeated within the text).
    All are 0 for a null or empty text, which the default rules therefore reject.

    Rows are evaluated independently, regardless of text length or id, so duplicate rows get the
    same result and empty input produces no rows. Input columns pass through, unless a result
    column of the same name replaces them.
    """
    # A generator is evaluated once, whereas Spark inlines a plain column into each filter on it.
    results = inline(array(_evaluate_rules(col("text"), rules, stop_words)))
    return docs.drop(*docs.select(results).columns).select("*", results)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their columns unchanged."""
    return docs.filter(_evaluate_rules(col("text"), rules, stop_words)["kept"])


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        names = [when(rule.is_broken(counts.getField), rule.measure) for rule in rules]
        violations = array_compact(array(*names).cast("array<string>"))
        return counts.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    text = coalesce(text, lit(""))
    parsed_text = struct(
        regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)).alias(
            "lines"
        ),
    )
    counts = evaluate_once(
        parsed_text,
        lambda x: _compute_text_counts(text, x["words"], x["lines"], stop_words),
    )
    return evaluate_once(counts, apply_rules)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": evaluate_once(
            _sliding_windows(words), _count_words_in_repeats
        ),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _sliding_windows(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(
            " ", word, *[words[i + n] for n in range(1, REPEAT_WINDOW)]
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent, so the sort bounds the cost for long texts.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                [get(sorted_windows, i + offset)["window"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    indexed = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    n_repeat_words = evaluate_once(
        evaluate_once(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(
        size(array_distinct(windows)) < size(windows), n_repeat_words
    ).otherwise(0)
