"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names the operators use internally. They are added to every test table to catch name collisions.
CONFLICTING_COLUMNS = "count length size chunk lot shard score start end kept copies spans ids target number greatest".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "two  words\n",
    "ÄÖÜ İ K ſ",
    "äöü i k s",
    "😀 it's <|endoftext|> done\n\n\n  1234567 \u00a0\u2003 x\x00y\x1c z",
    "汉字没有空格" * 2_000,
    "a" * 30_000,
]
# A duplicate row, two different texts with the same ID, and a null ID.
EDGE_CASE_ID_ROWS = [
    (-7, "said twice"),
    (-7, "said twice"),
    (2**62, "lesser text"),
    (2**62, "more text"),
    (None, "nameless"),
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es of or nt ea ti",
) -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


def lowered(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign IDs from 0 to the given texts and the edge-case texts, then append the rows with edge-case IDs."""
    return [*enumerate([*texts, *EDGE_CASE_TEXTS]), *EDGE_CASE_ID_ROWS]


def get_text_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def _table(rows: Iterable[Sequence]) -> pa.Table:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("clash", len(table)))
    return table


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of ID, text and optional language and source."""
    return spark.createDataFrame(_table(rows)).coalesce(3)


def write_documents(data_dir: os.PathLike, rows: Iterable[Sequence]) -> str:
    """Write the rows to ``documents.parquet`` in ``data_dir`` and return the directory path."""
    pq.write_table(_table(rows), f"{data_dir}/documents.parquet")
    return str(data_dir)
