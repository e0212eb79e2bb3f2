"""Helpers for adding columns to a DataFrame without column name collisions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    sha2,
    substring,
    unhex,
)

from plimsoll.functions.columns import named, quoted
from plimsoll.operators.joins import lookup_join


def stash_columns(df: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Rename the columns of `df` by position to avoid name collisions, then append `working_columns`."""
    stashed_columns = (
        col(quoted(name)).alias(f"_{i}") for i, name in enumerate(df.columns)
    )
    return df.select(*stashed_columns, *named(**working_columns))


def restore_columns(
    stashed_df: DataFrame, df: DataFrame, *added_names: str
) -> DataFrame:
    """Undo `stash_columns(df)`, keeping only the working columns listed in `added_names`."""
    replaced = {name.lower() for name in added_names}
    restored = [
        col(f"_{i}").alias(name)
        for i, name in enumerate(df.columns)
        if name.lower() not in replaced
    ]
    return stashed_df.select(*restored, *added_names)


def join_lookup(df: DataFrame, lookup_df: DataFrame, /, **keys: Column) -> DataFrame:
    """Add the non-key columns of `lookup_df`. `keys` maps each of its join keys to an expression over `df`."""
    joined_df = lookup_join(stash_columns(df, **keys), lookup_df, list(keys))
    return restore_columns(
        joined_df, df, *(name for name in lookup_df.columns if name not in keys)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even if a later filter uses its fields."""
    expanded_df = stash_columns(df, _struct=struct).select(
        "*", inline(array("_struct"))
    )
    return restore_columns(
        expanded_df, df, *expanded_df.schema["_struct"].dataType.names
    )


def transform_columns(
    df: DataFrame, names: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, which may filter or duplicate rows and modify the named columns.

    All other columns pass through under temporary aliases.
    """
    aliases = {
        name: name if name in names else f"_passing_{i}"
        for i, name in enumerate(df.columns)
    }
    return (
        transform(df.toDF(*aliases.values()))
        .select(*map(quoted, aliases.values()))
        .toDF(*aliases)
    )


def document_key() -> Column:
    """Return a 16-byte hash of `doc_id` and `text`. Unlike `doc_id`, this key is never null."""
    id_and_text = concat_ws(
        ":", coalesce(col("doc_id").cast("string"), lit("")), "text"
    )
    return unhex(substring(sha2(id_and_text, 256), 1, 32))
