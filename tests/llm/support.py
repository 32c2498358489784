"""Small synthetic test corpora and pure-Python reference implementations of operator logic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# The columns after doc_id and text deliberately collide with the operators' internal column names.
SCHEMA = "doc_id bigint, text string, key string, row string, score string, _salt string, `a.b` string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) rows, filling in the extra columns."""
    return create_df(
        spark, SCHEMA, *[(*row, "k", None, "s", "x", "y") for row in rows]
    ).repartition(3)


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es é ß".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a null id, a duplicate id and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, " ".join(generate_words(903, 30_000))),
        (
            904,
            "ÉCOLE École  naïve\u00a0space 漢字 🙂 It's 3.5, OK.\r\n\n  End <|endoftext|> x",
        ),
        (None, "a text without an id"),
        (905, "one of two texts with this id"),
        (905, "the other text with this id"),
        (906, "a row that is there twice"),
        (906, "a row that is there twice"),
        (907, "x" * 700),
    ]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def tokenize_for_index(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
