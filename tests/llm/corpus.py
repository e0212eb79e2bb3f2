"""Small test corpora and pure Python helpers. All texts are synthetic."""

import os
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support.frames import frame, records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "no\u00a0break\u2003em\u0085next\x1cfile",
    "ÉCOLE école İstanbul ΟΔΟΣ",
    "e\u0301 J\u030c j\u030c 🚢 船 \x00 nul",
    "a  <|endoftext|>  b <|ENDOFTEXT|> it's",
    "line\r\nline\r\nline\n\n  \nline",
    "1234 5678 ... ###",
]

# Names of the operators' internal columns, plus some names that need quoting.
CLASHING_NAMES = [
    "key",
    "node",
    "group",
    "place",
    "bytes",
    "rank",
    "span",
    "text_hash",
    "_0",
    "_struct",
    "a.b",
    "c`d",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha vel dor ni pa es gri"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique placeholder words."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_document_rows(texts: list[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[dict]:
    """Build rows covering edge-case and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 200_000),
            generate_text(2, 80),
            generate_text(2, 80),
            generate_text(3, 60),
        ]
    )
    rows += [rows[-1], {"doc_id": rows[-1]["doc_id"], "text": generate_text(4, 70)}]
    rows += [
        {"doc_id": None, "text": text}
        for text in (generate_text(5, 55), generate_text(2, 80), None)
    ]
    sources = ["web", "books", None, "Web"]
    return [
        row
        | {"lang": None, "source": sources[(row["doc_id"] or 0) % 4], "n_chars": None}
        for row in rows
    ]


def documents(spark, rows: list[dict]) -> DataFrame:
    return frame(spark, DOCUMENT_SCHEMA, rows)


def write_documents(spark, folder, rows: list[dict]) -> str:
    pq.write_table(documents(spark, rows).toArrow(), f"{folder}/documents.parquet")
    return str(folder)


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    return docs.select(
        "*",
        *(lit(f"my {name}").alias(name) for name in (*CLASHING_NAMES, *extra_names)),
    )


def collect_and_check_passthrough(result: DataFrame) -> list[dict]:
    """Collect `result`, asserting that the columns added by `with_clashing_columns` pass through unchanged."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = records(result)
    assert all(row[name] == f"my {name}" for row in rows for name in CLASHING_NAMES)
    return rows


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def run_sql(data_dir: str, table: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return records(pa.table(conn.sql(query)))
