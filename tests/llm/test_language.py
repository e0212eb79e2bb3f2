"""Test language identification accuracy on held-out texts."""

import zlib

import numpy as np
import pytest

from plimsoll.llm import queries
from plimsoll.llm.language import fit_language_model, identify_language
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.support.frames import assert_same_rows, records, read_table_rows

# Synthetic languages with real language codes. The first three differ by only one syllable.
SYLLABLES = {
    "da": "sk je hv or en ti øg",
    "no": "sk je hv or en ti ån",
    "sv": "sk je hv or en ti äl",
    "it": "gli zio ne cch ia to",
    "xx": "ქა რთ ულ იე ნა",
}


def labelled(seeds: range, n_words: int) -> list[dict]:
    return [
        {"doc_id": seed, "text": generate_text(seed, n_words, syllables), "lang": lang}
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, labelled(range(60), 40) + corpus.make_edge_case_rows()),
        sample_size=200,
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    rows = read_table_rows(sample_dir, "documents")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    predictions = records(queries.languages(spark, sample_dir))
    assert {
        row["doc_id"] for row in predictions if row["held_out"]
    } == true_labels.keys()
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.99
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)

    mislabelled_rows = [
        row | {"lang": "zz"} if row["doc_id"] in true_labels else row
        for row in reversed(rows)
    ]
    assert_same_rows(
        queries.languages(
            spark, corpus.write_documents(spark, tmp_path, mislabelled_rows)
        ),
        predictions,
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    assert {family.name: family.weights.shape[1] for family in model.families} == {
        "Germanic": 3,
        "Romance": 0,
        "xx": 0,
    }
    predictions = records(
        identify_language(documents(spark, labelled(range(100, 140), 15)), model)
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) > 0.98


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 3000, SYLLABLES["it"])
        + " "
        + generate_text(2, 30_000, SYLLABLES["xx"])
    )
    assert (
        identify_language(documents(spark, [(1, text)]), model).first().lang_pred
        == "xx"
    )


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    docs = corpus.with_clashing_columns(
        documents(spark, corpus.make_edge_case_rows()), "Score"
    )
    predictions = corpus.collect_and_check_passthrough(identify_language(docs, model))
    assert len(predictions) == len(corpus.make_edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["family"]) == ("und", 0, None)


def test_handles_minimal_or_empty_training_data(spark):
    docs = documents(spark, [(1, "some words", "en")])
    assert identify_language(docs, fit_language_model(docs)).first().lang_pred == "en"
    empty_model = fit_language_model(documents(spark, []))
    assert identify_language(docs, empty_model).first().lang_pred == "und"
    assert identify_language(documents(spark, []), empty_model).count() == 0
