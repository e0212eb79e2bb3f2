"""Corpus operators with their standard parameters. Each query takes `(spark, data_dir)` and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from plimsoll.functions.columns import add_filter_barrier, is_true, named
from plimsoll.llm import language, mixing, packing, quality, search, secret_scan
from plimsoll.llm.near_duplicates import group_near_duplicates
from plimsoll.llm.repeated_spans import remove_repeated_spans
from plimsoll.llm.sharding import assign_shards
from plimsoll.llm.shingles import SimilarityConfig
from plimsoll.llm.token_counts import count_tokens
from plimsoll.llm.vocabulary import Vocabulary
from plimsoll.sources import files
from plimsoll.workspace import new_output_path

COUNTING_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
SCANNING_VOCABULARY = "byte_bpe_50k.tiktoken"

TOKEN_LIMIT = 2048
WINDOW = 1024
END_ID = 0
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(files.escape_glob(f"{data_dir}/documents.parquet"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    clusters = group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    docs = docs.withColumn(
        "held_out", is_true(crc32(col("doc_id").cast("string")) % 3 == 1)
    )
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context limit. The cache starts empty."""
    vocabulary = Vocabulary(spark, COUNTING_VOCABULARY, by_word=True)
    # Compute the byte length first so that the text can be pruned before the join with the token counts.
    docs = read_documents(spark, data_dir).withColumn("n_bytes", _text_byte_length())
    with_counts = count_tokens(docs, vocabulary, new_output_path(spark, "token-counts"))
    return with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of equal byte size, partitioned by language, source and length."""
    dimensions = ["lang", "source", "n_chars"]
    summary_cols = named(
        size=_text_byte_length() + ROW_OVERHEAD_BYTES,
        text_crc32=crc32(coalesce("text", lit(""))),
    )
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id", *dimensions, *summary_cols
    )
    return assign_shards(
        doc_metadata, dimensions, col("size"), n_shards=N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = quality.build_text_metrics()
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    rules = quality.standard_rules({name: col(name) for name in metrics})
    # Sample first so that profiling computes metrics only for the sampled rows.
    ordered_rules = quality.order_rules(
        quality.sample_documents(docs).withColumns(metrics), rules
    )
    results = quality.apply_rule_cascade(docs.withColumns(metrics), ordered_rules)
    base_failed = rules["few_words"] | rules["repeated_phrases"]
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen spans removed, and the positions of those spans."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 1,024 tokens."""
    return build_packing_manifest(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for known patterns, and the spans of all matches.

    The span of a secret in an assignment includes the name it is assigned to.
    """
    vocabulary = Vocabulary(spark, SCANNING_VOCABULARY)
    scanned = secret_scan.find_secrets(
        read_documents(spark, data_dir), vocabulary, with_names=True
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return add_filter_barrier(scanned.select("doc_id", "secrets"), ["secrets"]).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_SECRET_PATTERNS
        ),
        sha2(
            format_spans(filter_by_kind(*secret_scan.KNOWN_SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return apply_standard_mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 others by inner product, with values quantized to steps of 1/64."""
    embeddings = spark.read.parquet(files.escape_glob(f"{data_dir}/embeddings.parquet"))
    vectors = embeddings.select(
        "vec_id", search.quantize_embedding(col("embedding"), 64).alias("vector")
    )
    return search.find_top_k_matches(
        search.build_forest(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def apply_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix the sources with cyclic weights 5, 2 and 1, targeting 150% of the corpus size in at most two epochs."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, (5, 2, 1)),
        total_share=1.5,
        max_epochs=2,
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents, and return each chunk's position and the checksum of its token ids."""
    chunks = packing.split_into_chunks(
        docs,
        Vocabulary(docs.sparkSession, PACKING_VOCABULARY, by_word=True),
        WINDOW,
        END_ID,
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(chunk_metadata, WINDOW)


def _text_byte_length() -> Column:
    return zeroifnull(octet_length("text")).cast("bigint")
