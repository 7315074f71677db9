"""Synthetic texts and small DataFrames for testing the corpus operators."""

import random
import re

import pyarrow as pa

# Edge cases: null, empty, blank, single word, unusual whitespace, and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "a b c d\x1ce\x85f",
    "𝒳 😀 İSTANBUL ß\x00",
]


def random_text(seed, num_words, vocabulary=50_000):
    """Generate a text of random words, which rarely repeat at the default vocabulary size."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, schema, rows):
    """Build a DataFrame without using Python workers."""
    column_names = [field.split()[0].strip("`") for field in re.split(r",\s+", schema)]
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=column_names), schema
    )


def make_documents(spark, texts):
    """Build a DataFrame of the texts, with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def with_conflicting_columns(df, *column_names):
    """Add string columns whose names collide with columns that an operator uses."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))
