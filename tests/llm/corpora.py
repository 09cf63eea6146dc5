"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
from collections.abc import Iterable, Mapping
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

_SYLLABLES = "ba ne ti ro lu ka mé sü do vi ser an".split()
_WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n\v\f",
    "one",
    "One",
    "two  words ",
    "exactly five words are here",
    "no break space \x1c\x85 null\x00byte",
    "Ñandú ÉCOLE école 東京 \U0001f6d2 ▁ ﻿",
    "a" * 700,
    "ab " * 300,
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    kept score size count group id row n_words n_shingles component_id n_links repeats hash start
    removed_spans kept_text n_removed limits values edges ids offset turns formatted end _salt
""".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(rng.choice(_WORDS) + separator for separator in separators).rstrip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after `n_edits` random word substitutions."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(_WORDS)
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign each text a unique random ID from a signed range that requires 64-bit integers."""
    texts = list(texts)
    return dict(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


def create_documents_df(
    spark: SparkSession, rows: Mapping | Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from IDs and texts, with an optional language and source."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    rows = [(*row, "en", "web")[:4] for row in rows]
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    docs = spark.createDataFrame(table).repartition(partitions)
    return docs.withColumn("n_chars", length("text").cast("long"))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns set to 'mine' to test for column name collisions."""
    return rows.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], lit("mine"))
    )


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_by_id(rows: DataFrame, key: str = "doc_id") -> dict[int | None, dict]:
    return {row[key]: row for row in collect_records(rows)}
