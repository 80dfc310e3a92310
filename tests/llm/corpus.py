"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache
from os import environ

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotdraw.llm.transducer import DEFAULT_TOKENIZER
from slotdraw.sources.tables import create_local_df

SYLLABLES = {
    "north": "sk ald vor ing thr und eld orm hv ys".split(),
    "south": "la mi cio na ve ro sa ti pue ño".split(),
    "east": "ко ра ни сту ве до мо ли жа пу".split(),
}
# Edge cases: null, no words, no letters, unusual whitespace and characters outside the Basic Multilingual Plane.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 + 3 = 15!",
    "a",
    "one\x0btwo\x0cthree\xa0four\x85five\x00six",
    "😀 𝒳 é é",
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering ``EDGE_CASE_TEXTS``, a very long text, a null ID, a duplicate row and an ID with two texts."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(-1, 160_000), generate_text(-2, 30)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(-3, 30)),
        (None, generate_text(-4, 30)),
    ]


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant ``"extra"`` columns with the given names and with names the operators use internally."""
    internal_names = [
        "doc",
        "variant",
        "row",
        "others",
        "start",
        "count",
        "shard",
        "a.b",
    ]
    return df.withColumns(dict.fromkeys([*internal_names, *names], F.lit("extra")))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


@cache
def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def by_sql(query: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()
