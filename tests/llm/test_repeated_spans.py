"""The removal of repeated passages against a plain Python version that reads the documents in order."""

import itertools
import random
import re

import pytest

from plimsoll.llm import queries, repeated_spans
from plimsoll.llm.repeated_spans import SpanShape, remove_repeated_spans
from tests.llm import corpus
from tests.llm.corpus import documents, make_document_rows, generate_text
from tests.support.frames import collect_column, records, read_table_rows


def reference_split_sentences(text: str, shape: SpanShape) -> list[list[str]]:
    """Each sentence's words, with the white space after each."""
    sentences = [[]]
    for word in re.findall(r"\S+\s*", text, re.ASCII):
        sentences[-1].append(word)
        if re.search(r"""\n|[.!?]["')\]]?\s*$""", word, re.ASCII):
            sentences.append([])
    divided = (
        [[word] for word in words] if len(words) > shape.longest_sentence else [words]
        for words in sentences
    )
    return [sentence for parts in divided for sentence in parts if sentence]


def is_long_enough(sentences: list, shape: SpanShape) -> bool:
    n_words = sum(map(len, sentences))
    return n_words >= shape.enough_words or (
        len(sentences) >= shape.n_sentences and n_words >= shape.min_words
    )


def all_runs(sentences: list, shape: SpanShape) -> list[tuple[int, int]]:
    runs = itertools.combinations(range(len(sentences) + 1), 2)
    return [
        (first, end)
        for first, end in runs
        if is_long_enough(sentences[first:end], shape)
    ]


def shortest_runs(sentences: list, shape: SpanShape) -> list[tuple[int, int]]:
    found = set()
    for number in range(len(sentences)):
        onwards = ((number, end) for end in range(number + 1, len(sentences) + 1))
        backwards = ((first, number + 1) for first in range(number, -1, -1))
        for runs in (onwards, backwards):
            found.update(
                itertools.islice(
                    (
                        run
                        for run in runs
                        if is_long_enough(sentences[slice(*run)], shape)
                    ),
                    1,
                )
            )
    return sorted(found)


def remove_repeats_sequentially(
    texts: list[str], runs_of=shortest_runs, shape: SpanShape = SpanShape()
) -> list[str]:
    seen, cleaned = set(), []
    for text in texts:
        sentences, covered = reference_split_sentences(text, shape), set()
        for first, end in runs_of(sentences, shape):
            span = tuple(
                tuple(corpus.split_words("".join(sentence)))
                for sentence in sentences[first:end]
            )
            covered.update(range(first, end) if span in seen else ())
            seen.add(span)
        words = [
            (word, number)
            for number, sentence in enumerate(sentences)
            for word in sentence
        ]
        bare, in_window = corpus.split_words(text), set()
        for first in range(len(bare) - shape.window_words + 1):
            window = " ".join(bare[first : first + shape.window_words])
            in_window.update(
                range(first, first + shape.window_words) if window in seen else ()
            )
            seen.add(window)
        kept = (
            word
            for place, (word, number) in enumerate(words)
            if number not in covered and place not in in_window
        )
        cleaned.append(re.match(r"\s*", text, re.ASCII)[0] + "".join(kept))
    return cleaned


def strip_seen_prefixes(runs: list[list[str]]) -> list[list[str]]:
    seen, rests = set(), []
    for words in runs:
        openings = {tuple(words[: place + 1]) for place in range(len(words))}
        rests.append(words[len(openings & seen) :])
        seen |= openings
    return rests


def test_the_query_agrees_with_plain_python(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    found = sorted(
        records(queries.deduplicated_texts(spark, sample_dir)),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in found] == remove_repeats_sequentially(texts)
    for row, text in zip(found, texts):
        left = bytearray(text.encode())
        for stretch in reversed(row["removed"]):
            del left[stretch["start"] : stretch["end"]]
        assert left.decode() == row["text"] and row["n_removed_bytes"] == len(
            text.encode()
        ) - len(left)


def test_a_passage_in_many_documents_stays_only_in_the_first(spark):
    passage = generate_text(0, 54, "é ße ñu 船")
    own = [
        (generate_text(seed, 20), generate_text(-seed, 18, "fa re sol ti do"))
        for seed in range(1, 300)
    ]
    texts = [f"{before} {passage}\n{after}" for before, after in own]
    cleaned = collect_column(
        remove_repeated_spans(
            documents(spark, make_document_rows(texts)).repartition(5)
        ),
        "text",
        "doc_id",
    )
    # Words that stood next to the passage in an earlier text as well are part of the repeat.
    befores = strip_seen_prefixes([before.split()[::-1] for before, _ in own])
    afters = strip_seen_prefixes([after.split() for _, after in own])
    assert cleaned == texts[:1] + [
        " ".join(before[::-1] + after) for before, after in zip(befores[1:], afters[1:])
    ]


def test_long_sentences_count_alone_and_short_ones_do_not(spark):
    long_sentence = generate_text(0, 60).replace(".", "") + '." '
    small_talk = "Yes. No. Maybe so. "
    texts = [
        long_sentence + generate_text(1, 30),
        long_sentence + generate_text(2, 30),
        small_talk + generate_text(3, 30),
        small_talk + generate_text(4, 30),
    ]
    texts.append(
        "\n".join(
            [
                generate_text(5, 27),
                generate_text(6, 9),
                generate_text(5, 27).replace(" ", "\t "),
                generate_text(7, 9),
            ]
        )
    )
    expected = [
        texts[0],
        generate_text(2, 30),
        texts[2],
        texts[3],
        "\n".join([generate_text(5, 27), generate_text(6, 9), generate_text(7, 9)]),
    ]
    assert (
        collect_column(
            remove_repeated_spans(documents(spark, make_document_rows(texts))),
            "text",
            "doc_id",
        )
        == expected
    )


def test_sliding_spans_find_what_comparing_runs_of_every_length_finds(spark):
    draw = random.Random(0)
    sentences = [
        " ".join(f"w{n_words}x{place}" for place in range(n_words)) + "."
        for n_words in (1, 2, 5, 9, 14, 30)
    ]
    texts = [" ".join(draw.choices(sentences, k=draw.randrange(9))) for _ in range(150)]
    cleaned = collect_column(
        remove_repeated_spans(documents(spark, make_document_rows(texts))),
        "text",
        "doc_id",
    )
    assert cleaned == remove_repeats_sequentially(texts, all_runs)


def test_short_last_sentences_and_passages_without_punctuation_go_too(spark):
    def unpunctuated(stem: str, n_words: int) -> str:
        return " ".join(f"{stem}{place}" for place in range(n_words))

    letter = unpunctuated("dear", 30) + ". Kind regards."
    speech = unpunctuated("um", 51)
    texts = [letter, letter, f"so {speech} and then", f"well now {speech} but no"]
    cleaned = collect_column(
        remove_repeated_spans(documents(spark, make_document_rows(texts))),
        "text",
        "doc_id",
    )
    assert cleaned == [letter, "", texts[2], "well now but no"]


def test_a_long_passage_goes_whole_wherever_its_sentences_end(spark):
    texts, expected = [], []
    for case, (n_words, sentence_words) in enumerate(
        itertools.product((51, 52, 76, 200), (4, 18, 30, 45))
    ):
        words = [
            f"é{case}x{place}" + "." * (place % sentence_words == 0)
            for place in range(1, n_words + 1)
        ]
        passage = " ".join(words)
        lead = " ".join(f"lead{case}x{place}" for place in range(48))
        texts += [
            f"So {passage} then.",
            f"Well now {passage} but no.",
            f"{lead} {passage} too.",
            "\n".join(words),
        ]
        expected += [texts[-4], "Well now but no.", f"{lead} too.", ""]
    assert (
        collect_column(
            remove_repeated_spans(documents(spark, make_document_rows(texts))),
            "text",
            "doc_id",
        )
        == expected
    )


def test_anchors_lose_no_window_of_excerpts_or_of_texts_that_repeat_themselves(spark):
    draw = random.Random(0)
    words = [f"w{place}" + "." * (draw.random() < 0.04) for place in range(4000)]
    texts = [
        " ".join(words[first : first + draw.randrange(45, 120)])
        for first in draw.choices(range(4000), k=150)
    ]
    for period in (1, 2, 7, 26, 40):
        cycle = [
            f"p{period}x{place}" + "." * (place == period // 2)
            for place in range(period)
        ]
        texts.append(" ".join(itertools.islice(itertools.cycle(cycle), period + 51)))
    cleaned = collect_column(
        remove_repeated_spans(documents(spark, make_document_rows(texts))),
        "text",
        "doc_id",
    )
    assert cleaned == remove_repeats_sequentially(texts)


@pytest.fixture
def hashed(monkeypatch):
    """The tables of spans that are made during a test, by the name of their kind."""
    tables, spans_of = {}, repeated_spans._spans

    def recording(texts, runs_of):
        return tables.setdefault(runs_of.__name__, spans_of(texts, runs_of))

    monkeypatch.setattr(repeated_spans, "_spans", recording)
    return tables


def test_each_kind_of_span_is_shuffled_once(spark, stored_plans):
    remove_repeated_spans(
        documents(spark, make_document_rows([generate_text(0, 80)] * 2))
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*\b(?:span|anchor)#",
                "".join(stored_plans),
            )
        )
        == 3
    )


def test_single_windows_are_compared_only_at_the_ends_of_a_copied_passage(
    spark, hashed
):
    passage = generate_text(0, 5000)
    texts = [f"So {passage} then.", f"Well now {passage} but no."]
    docs = documents(spark, make_document_rows(texts)).repartitionByRange(2, "doc_id")
    assert collect_column(remove_repeated_spans(docs), "text", "doc_id") == [
        texts[0],
        "Well now but no.",
    ]
    assert hashed["windows"].count() < 200


def test_a_passage_in_every_document_makes_no_large_group(spark, hashed):
    texts = [
        f"{generate_text(seed, 30)} {generate_text(0, 90)} {generate_text(seed + 1000, 30)}"
        for seed in range(1, 300)
    ]
    docs = documents(spark, make_document_rows(texts)).repartition(3)
    assert collect_column(
        remove_repeated_spans(docs), "text", "doc_id"
    ) == remove_repeats_sequentially(texts)
    for kind, key in (
        ("anchors", "anchor"),
        ("windows", "span"),
        ("sentence_runs", "span"),
    ):
        assert (
            hashed[kind]
            .dropna(subset=key)
            .groupBy(key)
            .count()
            .filter("count > 8")
            .isEmpty()
        )


@pytest.mark.parametrize(("n_tasks", "window_words"), [(1, 51), (7, 51), (7, 8)])
def test_null_and_repeated_rows_count_alike_in_any_order_and_task(
    spark, n_tasks, window_words
):
    draw = random.Random(0)
    words = generate_text(0, 1500).split()
    shape = SpanShape(window_words=window_words)
    excerpts = [
        " ".join(words[first : first + draw.randrange(30, 200)])
        for first in draw.choices(range(1400), k=60)
    ]
    texts = [
        corpus.replace_random_words(text, seed, seed % 3)
        for seed, text in enumerate(excerpts)
    ] + [None, "", "la " * 200]
    rows = [
        {"doc_id": draw.choice([None, None, *range(-10, 10)]), "text": text}
        for text in texts + texts[::3]
    ]
    rows += rows[::2]
    docs = (
        documents(spark, draw.sample(rows, len(rows)))
        .repartition(n_tasks)
        .selectExpr("*", "text AS old")
    )

    distinct = docs.dropna(subset="text").selectExpr(
        "doc_id IS NULL AS last", "doc_id", "xxhash64(text) AS h", "text"
    )
    in_order = [
        (row["doc_id"], row["text"])
        for row in records(distinct.distinct().sort("last", "doc_id", "h"))
    ]
    expected = dict(
        zip(
            in_order,
            remove_repeats_sequentially([text for _, text in in_order], shape=shape),
        )
    )
    found = records(remove_repeated_spans(docs, shape))
    assert len(found) == len(rows)
    assert [row["text"] for row in found] == [
        expected.get((row["doc_id"], row["old"])) for row in found
    ]


def test_odd_rows_and_clashing_names(spark):
    rows = corpus.make_edge_case_rows()
    found = corpus.collect_and_check_passthrough(
        remove_repeated_spans(
            corpus.with_clashing_columns(documents(spark, rows), "removed", "at")
        )
    )
    original = next(row for row in rows if row["text"] == generate_text(2, 80))
    expected = [
        (
            row["doc_id"],
            "" if row["text"] == original["text"] and row != original else row["text"],
        )
        for row in rows
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in found), key=str) == sorted(
        expected, key=str
    )


def test_an_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
