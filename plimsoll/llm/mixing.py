"""Mix sources according to target weights, sampling an exact word budget from each.

Each source's documents are ordered pseudo-randomly by hash. The mix includes as many full epochs as
fit in the budget, then continues in the same order until the budget is reached. The cutoff is found
using prefix sums over hash ranges, so no source is ever sorted in a single task.
"""

import itertools
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from plimsoll.functions.columns import named
from plimsoll.llm.frames import join_lookup
from plimsoll.llm.ordering import with_prefix_sum
from plimsoll.llm.texts import WORD_PATTERN
from plimsoll.operators.joins import lookup_join
from plimsoll.operators.slices import Slices
from plimsoll.workspace import materialize, materialize_with_count


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin from `cycle`, in code point order with nulls last."""
    sources, n_sources = materialize_with_count(
        docs.select("source", isnull("source").alias("is_null")).distinct()
    )
    numbered_df = Slices.plan(
        sources, [], ["is_null", "source"], n_rows=n_sources
    ).number(sources, "place")
    weights = lit([float(weight) for weight in cycle])
    return numbered_df.select(
        "source", weights[(col("place") % len(cycle)).cast("int")].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (word count), the per-source `source_size` and `target`, and `taken` (words sampled over all epochs).

    The total budget is `total_share` times the corpus word count, allocated by `weights` (rows of
    `source` and `weight`). Each source is capped at `max_epochs` times its size, and any shortfall is
    redistributed to the others by weight. One document per source is truncated so that `taken` sums
    to the rounded target. The result depends on the seed but not on input order or partitioning.

    A null text has zero words. A null source is treated like any other, and a source without a weight
    contributes nothing. Rows with the same source, id and text are sampled identically, so if the
    cutoff falls among them, the total can miss the target by less than one word per row. Rows with
    null ids are ordered by the hash of their text.
    """
    join_keys = {
        "source": col("source"),
        "doc_id": col("doc_id"),
        "key": xxhash64(lit(seed), "doc_id", "text"),
    }
    size = zeroifnull(regexp_count("text", lit(r"\S+"))).cast("bigint")
    sizes_df = materialize(
        docs.groupBy(*named(**join_keys, size=size)).agg(count("*").alias("n_rows"))
    )

    n_words = col("size") * col("n_rows")
    weights_df = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = lookup_join(
        sizes_df.groupBy("source").agg(F.sum(n_words).alias("source_size")),
        weights_df,
        ["source"],
    )
    sources = materialize(sources.withColumn("group", monotonically_increasing_id()))
    targets_df = lookup_join(
        sizes_df, _with_targets(sources, total_share, max_epochs), ["source"]
    )

    allocated_df = (
        with_prefix_sum(targets_df, "group", n_words, "before", "doc_id")
        .withColumn("budget", F.round("target").cast("bigint"))
        .withColumn("n_epochs", expr("budget DIV greatest(source_size, 1)"))
        .withColumn(
            "unspent", expr("greatest(budget - n_epochs * source_size - before, 0)")
        )
        .withColumn("taken", expr("n_epochs * size + least(size, unspent DIV n_rows)"))
    )
    return join_lookup(
        docs,
        allocated_df.select(*join_keys, "size", "source_size", "target", "taken"),
        **join_keys
    )


def build_mixed_corpus(mixed_df: DataFrame) -> DataFrame:
    """Expand the output of `mix_sources` into one row per sampled document and zero-based `epoch`.

    A partially sampled document is truncated after its last sampled word. Documents with no words are dropped.
    """
    epochs = sequence(lit(0), expr("(taken - 1) DIV size"))
    exploded_df = mixed_df.filter("taken > 0").withColumn("epoch", explode(epochs))
    n_words = expr("taken - epoch * size")
    # Only the one text per source that needs truncating is sent to the Python UDF.
    truncated_text = arrow_udf(_truncate_to_words, "string")(
        when(n_words < col("size"), col("text")), n_words
    )
    return exploded_df.withColumn("text", coalesce(truncated_text, "text"))


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    Increases the words per unit of weight until uncapped sources cover the shortfall of capped ones.
    """
    weight = greatest("weight", lit(0.0))
    capacity = max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        )
        n_words, capped_words, uncapped_weight = sources.agg(
            *map(zeroifnull, sums)
        ).first()
        required = (
            (total_share * n_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if required <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity.cast("double"))
            )
        words_per_weight = required


def _truncate_to_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    def truncate(text: str, n_words: int) -> str:
        return text[
            : next(
                itertools.islice(re.finditer(WORD_PATTERN, text), n_words - 1, None)
            ).end()
        ]

    return pa.array(
        [
            text and truncate(text, n)
            for text, n in zip(texts.to_pylist(), counts.to_pylist())
        ],
        pa.string(),
    )
