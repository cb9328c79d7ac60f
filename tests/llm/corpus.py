"""Small test corpora. All texts, addresses and insults in them are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daymart.llm.tables import SCHEMAS
from tests.building import make_arrow_table, make_df

SYLLABLES = (
    "an",
    "ble",
    "ció",
    "der",
    "eß",
    "fo",
    "gü",
    "hi",
    "ko",
    "lu",
    "mé",
    "ño",
    "pa",
    "ri",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "x",
    "\x00",
    "日本語　テキスト",
    "İ ẞ 🙂 é",
    "y" * 300,
)

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "block",
    "bands",
    "component",
    "content",
    "document",
    "dropped",
    "features",
    "group",
    "hash",
    "item",
    "kept",
    "label",
    "line",
    "lines",
    "n_bytes",
    "n_lines",
    "other",
    "position",
    "rank",
    "score",
    "shard",
    "text_hash",
    "weight",
    "words",
    "writer",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, plus a column for each of ``INTERNAL_COLUMN_NAMES``."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``output_dir``. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
