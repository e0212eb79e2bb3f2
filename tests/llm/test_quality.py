"""Test text metrics against a Python reference, and the rule cascade's ordering and short-circuiting."""

from collections import Counter

from pyspark.sql.functions import assert_true, col, length

from plimsoll.llm import quality, queries, queries_sql
from plimsoll.llm.quality import ProfiledRule
from tests.llm import corpus
from tests.llm.corpus import documents, make_document_rows, generate_text
from tests.support.frames import assert_same_rows, collect_column


def reference_quality_metrics(text: str | None) -> dict:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def make_ordered_rules(rules: dict) -> list[ProfiledRule]:
    return [
        ProfiledRule(name, reject_condition, 0.0, 1.0)
        for name, reject_condition in rules.items()
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql(sample_dir, "documents", queries_sql.QUALITY_VERDICTS)
    assert_same_rows(queries.quality_verdicts(spark, sample_dir), expected)


def test_metrics_match_reference_on_edge_case_texts(spark):
    rows = corpus.make_edge_case_rows() + make_document_rows(
        ["a a a", "a a a a", "a b c x a b c", "ab c d a bc d", "x y " * 50_000]
    )
    metrics_df = documents(spark, rows).withColumns(quality.build_text_metrics())
    assert_same_rows(
        metrics_df.select(*quality.build_text_metrics()),
        [reference_quality_metrics(row["text"]) for row in rows],
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic texts, deliberately corrupted to trigger each rule.
    clean_text = generate_text(0, 200)
    texts_by_rule = {
        None: clean_text,
        "few_words": generate_text(0, 49),
        "repeated_phrases": " ".join([generate_text(0, 30)] * 3),
        "repeated_lines": clean_text + "\nMenu" * 5,
        "symbols": clean_text.replace(".", "###"),
        "odd_word_length": clean_text.replace(" ", "unendinglyso "),
        "few_letters": clean_text + "".join(f" {number}" for number in range(100, 170)),
        "capitals": clean_text.upper(),
    }
    result_df = quality.apply_rule_cascade(
        documents(spark, make_document_rows([*texts_by_rule.values()])),
        make_ordered_rules(quality.standard_rules()),
    )
    assert collect_column(result_df, "rejected_by", "doc_id") == list(texts_by_rule)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs = documents(
        spark, make_document_rows([generate_text(seed, 4000) for seed in range(100)])
    )
    rules = {
        "never": col("doc_id") < 0,
        "costly": (quality.build_text_metrics()["n_repeat_words"] >= 0)
        & (col("doc_id") < 60),
        "cheap": col("doc_id") < 50,
    }
    ordered_rules = quality.order_rules(quality.sample_documents(docs), rules)
    assert [(rule.name, rule.rejection_rate) for rule in ordered_rules] == [
        ("cheap", 0.5),
        ("costly", 0.6),
        ("never", 0.0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    is_short = length("text") < 5
    rules = {"short": is_short, "trap": assert_true(~is_short).isNotNull()}
    result_df = quality.apply_rule_cascade(
        documents(spark, make_document_rows(["abc", "long enough"])).repartition(2),
        make_ordered_rules(rules),
    )
    assert collect_column(result_df, "kept", "doc_id") == [False, True]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = corpus.with_clashing_columns(
        documents(spark, corpus.make_edge_case_rows()), "kept", "rejected_by", "n_words"
    )
    result_df = quality.apply_rule_cascade(
        docs,
        quality.order_rules(
            quality.sample_documents(docs, 10), quality.standard_rules()
        ),
    )
    actual = corpus.collect_and_check_passthrough(result_df)
    assert len(actual) == len(corpus.make_edge_case_rows())
    assert all(
        row["kept"] == (len(corpus.split_words(row["text"])) >= 50) for row in actual
    )


def test_handles_empty_table(spark, tmp_path):
    assert (
        queries.quality_verdicts(
            spark, corpus.write_documents(spark, tmp_path, [])
        ).count()
        == 0
    )
