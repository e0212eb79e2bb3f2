"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last preserve the document columns. Results are materialized between stages, so a lost executor
recomputes at most part of one stage, and a stage's intermediate tables are freed before the next begins.
Edge cases are handled as each operator documents, and empty input gives empty output at every stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from plimsoll.llm import language, mixing, packing, queries
from plimsoll.llm.frames import transform_columns, expand_struct
from plimsoll.llm.near_duplicates import drop_near_duplicates
from plimsoll.llm.secret_scan import redact_secrets
from plimsoll.llm.vocabulary import Vocabulary
from plimsoll.workspace import materialize_result

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is not recognised, and fill missing labels with the prediction.

    Texts that are null, empty, without letters or in a language unknown to the model are dropped. If
    there are no labelled documents to train on, all documents are dropped.
    """
    model = language.fit_language_model(docs)

    def filter_and_label(df: DataFrame) -> DataFrame:
        prediction = language.predict_known_language(
            col("text"), model, MIN_LANGUAGE_SCORE
        )
        identified_df = expand_struct(df, struct(prediction.alias("lang_pred"))).filter(
            "lang_pred IS NOT NULL"
        )
        return identified_df.withColumn("lang", coalesce("lang", "lang_pred"))

    return transform_columns(docs, ["text", "lang"], filter_and_label)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id from each group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and random keys. No documents are dropped, and text without secrets is unchanged."""
    return _with_char_count(
        redact_secrets(docs, Vocabulary(spark, queries.SCANNING_VOCABULARY))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat or truncate documents to match each source's weight. Repeats keep the original id."""

    def apply_mix(df: DataFrame) -> DataFrame:
        return mixing.build_mixed_corpus(queries.apply_standard_mix(df))

    return _with_char_count(
        transform_columns(docs, ["doc_id", "text", "source"], apply_mix)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, and return one row per `sequence_id`.

    `ids` is padded with the end token id. `lengths`, `doc_ids` and `starts` describe the chunks in order.
    """
    vocabulary = Vocabulary(spark, queries.PACKING_VOCABULARY, by_word=True)
    chunks_df = packing.split_into_chunks(
        docs, vocabulary, queries.WINDOW, queries.END_ID, compress=True
    )
    assigned_df = packing.assign_chunks_to_sequences(chunks_df, queries.WINDOW)
    return packing.assemble_sequences(
        assigned_df, queries.WINDOW, queries.END_ID, doc_ids="doc_id", starts="start"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
