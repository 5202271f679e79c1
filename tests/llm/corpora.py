"""Small test corpora. All texts, names and numbers are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

LONG_TEXT = "\n".join(f"word{i % 9973} and more{i % 131}" for i in range(40_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Ünï cödé 中文\u3000😀 é ΟΔΟΣ İ  x \x85 y",
    "nul\x00byte and <|endoftext|> or <|ENDOFTEXT|>  twice  ",
    "x" * 3000,
    LONG_TEXT,
]

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "spans",
        "ids",
        "n_tokens",
        "n_lines",
        "kept",
        "target",
        "features",
        "finding",
    ),
    *(
        "doc_order",
        "text_hash",
        "set_id",
        "high",
        "line",
        "start",
        "copy",
        "quality",
        "toxic",
    ),
    "a.b c",
)

FRAGMENTS = [
    *"abAB01.,'-@+( \n\t\r",
    "  ",
    "'s",
    "the",
    "é",
    "\u0301",
    " ",
    "\u3000",
    "中",
    "😀",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), st.text(max_size=2)),
    max_size=30,
).map("".join)
many_examples = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id bigint, text string", rows).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another text"),
        (None, "no id"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` to the documents with the literal value ``mine``."""
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def random_words(rng: Random, num_words: int, vocab_size: int = 400) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    word_ids = rng.choices(
        range(vocab_size), [1 / (n + 3) for n in range(vocab_size)], k=num_words
    )
    return [
        "".join("bacodeflim"[int(digit)] for digit in str(word_id * 37))
        for word_id in word_ids
    ]


def arrow_texts(texts: Iterable[str | None]) -> pa.Array:
    """Return the texts as a task receives them: a sliced Arrow array with nulls replaced by ""."""
    return pa.array(["before", *(text or "" for text in texts), "after"])[1:-1]
