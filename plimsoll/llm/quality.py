"""Filter low-quality documents with a cascade of rules, evaluating the most cost-effective rule first.

Each rule's cost and rejection rate are profiled on a sample, and the rules are chained in one CASE
expression ordered by rejections per second. Evaluation short-circuits at the first rule that rejects a
document. The sample affects only the order, never which documents are kept. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    java_method,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from plimsoll.functions.columns import is_true, named
from plimsoll.llm.frames import expand_struct

# Lower bound on the line count, so that a short text is not rejected for one or two duplicate lines.
_FEW_LINES = 7
# Enough bits to hold any array index.
_START_BITS = 31


@dataclass(frozen=True, eq=False)
class ProfiledRule:
    """A rejection predicate with its measured rejection rate and its cost in nanoseconds per document."""

    name: str
    rejects: Column
    rejection_rate: float
    cost: float


def build_text_metrics() -> dict[str, Column]:
    """Build metrics over the full `text`, all 0 if it is null or empty. None is quadratic in the text length.

    They count words, code points in words, symbols from `#*$%&|<>`, non-blank lines that
    duplicate an earlier line, and words in trigrams that occur more than once.
    """
    counts = {
        "n_words": size(_split_words()),
        "word_chars": length(concat_ws("", _split_words())),
        "n_symbols": _count("[#*$%&|<>]"),
        "n_dup_lines": _let(
            _split_nonblank_lines(),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        "n_repeat_words": _let(_split_words(), _count_words_in_repeated_trigrams),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def standard_rules(
    precomputed_metrics: Mapping[str, Column] | None = None,
) -> dict[str, Column]:
    """Return the standard rejection predicates, suitable for any language with space-delimited words.

    Most follow Rae et al., "Scaling Language Models", 2021. Pass any `build_text_metrics` columns that are
    already computed as `precomputed_metrics`. The rest are computed only when a rule that needs them is evaluated.
    """
    metrics = build_text_metrics() | dict(precomputed_metrics or {})
    n_words = metrics["n_words"]
    return {
        "few_words": n_words < 50,
        "repeated_phrases": 2 * metrics["n_repeat_words"] > n_words,
        "repeated_lines": 10 * metrics["n_dup_lines"]
        > 3 * greatest(size(_split_nonblank_lines()), lit(_FEW_LINES)).cast("bigint"),
        "symbols": 10 * metrics["n_symbols"] > n_words,
        "odd_word_length": ~try_divide(metrics["word_chars"], n_words).between(2, 12),
        "few_letters": 5 * _count(r"(?:^|\s)[^\s\p{L}]++(?!\S)") > n_words,
        "capitals": 2 * _count(r"\p{Lu}") > metrics["word_chars"],
    }


def sample_documents(docs: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Return a uniform random sample of about `sample_size` documents."""
    return docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[ProfiledRule]:
    """Profile every rule on every document in the sample, and sort the rules by rejections per unit cost.

    Rules that reject nothing come last, cheapest first. An empty sample preserves the input order.
    """
    trials = sample.select(
        *(
            _time_rule(predicate).alias(f"trial_{i}")
            for i, predicate in enumerate(rules.values())
        )
    )
    means = (
        expr(f"array(avg(int({trial}.rejected)), avg({trial}.nanos))")
        for trial in trials.columns
    )
    profiled_rules = [
        ProfiledRule(name, predicate, rate or 0.0, max(cost or 0.0, 1.0))
        for (name, predicate), (rate, cost) in zip(
            rules.items(), trials.agg(*means).first()
        )
    ]
    return sorted(
        profiled_rules, key=lambda rule: (-rule.rejection_rate / rule.cost, rule.cost)
    )


def apply_rule_cascade(docs: DataFrame, rules: Sequence[ProfiledRule]) -> DataFrame:
    """Add `rejected_by` (the first rule that rejects the document) and `kept` (true if no rule does).

    A rule that evaluates to null does not reject. The standard rules depend only on `text`, and a null or
    empty text fails `few_words`. Rows are evaluated independently, so duplicates get the same result.
    """
    cascade = when(lit(False), lit(""))
    for rule in rules:
        cascade = cascade.when(rule.rejects, rule.name)
    return expand_struct(docs, struct(cascade.alias("rejected_by"))).withColumn(
        "kept", isnull("rejected_by")
    )


def _time_rule(predicate: Column) -> Column:
    """Return a rule's result and elapsed time, measured on the executor to exclude job overhead."""

    def now() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def evaluate_timed(start: Column) -> Column:
        return _let(
            is_true(predicate),
            lambda is_rejected: struct(
                *named(rejected=is_rejected, nanos=now() - start)
            ),
        )

    return _let(now(), evaluate_timed)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once up front rather than once per array element."""
    return transform(array(value), func)[0]


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _split_words() -> Column:
    return regexp_extract_all(_text_or_empty(), lit(r"\S+"), 0)


def _split_nonblank_lines() -> Column:
    return F.filter(split(_text_or_empty(), "\n"), lambda line: line.rlike(r"\S"))


def _count(pattern: str) -> Column:
    return regexp_count(_text_or_empty(), lit(pattern)).cast("bigint")


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams. Prefilter by hash so that few strings need sorting."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    starts = sequence(lit(0), size(words) - 3)
    hash_and_start = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_trigram(start)), _START_BITS) + start,
    )
    candidate_starts = transform(
        _find_duplicate_elements(
            hash_and_start, lambda packed: shiftright(packed, _START_BITS)
        ),
        lambda packed: packed.bitwiseAND(2**_START_BITS - 1).cast("int"),
    )
    candidates = transform(
        candidate_starts,
        lambda start: struct(
            *named(text=concat_ws(" ", *get_trigram(start)), start=start)
        ),
    )
    covered_positions = transform(
        _find_duplicate_elements(candidates, lambda trigram: trigram.text),
        lambda trigram: sequence(trigram.start, trigram.start + 2),
    )
    return when(
        size(words) > 3, size(array_distinct(flatten(covered_positions)))
    ).otherwise(0)


def _find_duplicate_elements(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. Sorting `values` must make equal keys adjacent."""

    def select_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(element: Column, index: Column) -> Column:
            return (key(element) == key(get(sorted_values, index - 1))) | (
                key(element) == key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return _let(sort_array(values), select_duplicates)
