"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key key_ _right_key score label spans cut cuts row count size words fingerprint language "
    "n_tokens data start end leads"
).split()

_SYLLABLES = "ka lo mi ne su ra té vo pi du ße an".split()
_STOP_WORDS = "the of and to a in is that it for".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a realistic proportion of stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.4 else synthetic_word

    sentences = (
        range(start, min(start + 12, num_words)) for start in range(0, num_words, 12)
    )
    return " ".join(
        " ".join(generate_word() for _ in positions).capitalize() + "."
        for positions in sentences
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "É\u00a0é\u2003\x85\x1c \x00 😀😀 日本語のテキスト",
    "a" * 3_000,
    "again " * 400,
    generate_text(0, 30_000),
    generate_text(1, 80),
    generate_text(1, 80),
]
# Also covers a duplicate row, an id with two different texts, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, generate_text(2, 70)),
    (50, generate_text(2, 70)),
    (-51, generate_text(3, 60)),
    (-51, generate_text(4, 60)),
    (None, generate_text(5, 60)),
    (None, None),
]


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding CONFLICTING_COLUMNS."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    df = spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def make_labels_df(spark, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")
