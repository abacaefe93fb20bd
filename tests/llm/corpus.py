"""Small test corpora. All texts, including the edge cases, are synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.build import make_df

Doc = tuple[int | None, str | None]

_SYLLABLES = [
    "an",
    "be",
    "ción",
    "do",
    "er",
    "fü",
    "ga",
    "hi",
    "in",
    "ko",
    "lu",
    "me",
    "st",
    "th",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "\n\nA  line \r\nwith odd   spaces\x85 \x1c and a \x00 byte  ",
    "ÉCOLE İstanbul ΟΔΟΣ é ǅ 漢字 🙂🙂 ½ 12345 it's I'LL we'd",
    "<|endoftext|> a<|startoftext|>b  <|endoftext|><|endoftext|> <|ENDOFTEXT|> <|end",
]


def prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    tokens = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + "." * (i % 9 == 8) for i, word in enumerate(tokens)
    ).capitalize()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text: a navigation menu, all caps, symbols or one repeated word."""
    tokens = prose(seed, words).split()
    variants = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        f"{tokens[0]} " * words,
    ]
    return variants[seed % 4]


def with_edge_cases(docs: list[Doc]) -> list[Doc]:
    """Return ``docs`` plus edge-case texts, a duplicate row, and duplicate, negative and null IDs."""
    edge_case_docs = [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    (first_id, first_text), (_, second_text) = docs[:2]
    return [
        *docs,
        *edge_case_docs,
        docs[0],
        (first_id, second_text),
        (-5, second_text),
        (None, first_text),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, docs: Iterable[Doc], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``docs``, adding ``extra_columns`` to test for name collisions."""
    df = make_df(spark, "doc_id long, text string", docs).repartition(2)
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)
