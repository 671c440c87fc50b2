"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Synthetic languages, each defined by its syllables and a few high-frequency stop words.
LANGUAGES = {
    "en": ("th er on an re he in ed nd ing tion".split(), "the of and to is".split()),
    "de": ("en ch ge sch ung keit ver ä ü ß".split(), "der die und nicht für".split()),
    "el": ("κα το ση να ρι μα λο πε ου".split(), "και το να της".split()),
}
EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "one", "12 345", "a\x00b c d 😀 ΟΔΟΣ İ"]
# Column names that could collide with an operator's own columns, or that require quoting.
CONFLICTING_COLUMNS = (
    "row id key size label member digest _digest _position fingerprint blob found bucket position "
    "words Score a.b with`tick"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random text in a synthetic language, with punctuation and line breaks."""
    syllables, stop_words = LANGUAGES[lang]
    parts, separator = [], "."
    for _ in range(num_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stop_words) if rng.random() < 0.3 else rare_word
        parts.append(word.capitalize() if "." in separator else word)
        [separator] = rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 7, 3])
        parts.append(separator)
    return "".join(parts).rstrip()


def corpus(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None, **extra_columns
) -> DataFrame:
    """Create a multi-partition DataFrame of documents. IDs default to a sequence from 0."""
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_arrays = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string())} | extra_arrays
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a literal column for each conflicting name, using the name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names))
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    """Assert that the conflicting columns are unchanged, except for ``replaced_columns``."""
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    rows = result_df.toArrow().to_pylist()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert rows and all(row[name] == name for row in rows for name in preserved_columns)


def collect_by_id(df: DataFrame, column: str | None = None) -> dict:
    """Collect a dict mapping each ``doc_id`` to its row, or to its ``column`` value if given."""
    return {
        row["doc_id"]: row[column] if column else row
        for row in df.toArrow().to_pylist()
    }
