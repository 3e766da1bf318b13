"""Helpers for building small test corpora. All texts defined here, even the spam, are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_sample_folder

_SYLLABLES = (
    "ba ce di fo gu han jel kim lor mun ne pi qua ros tü vé wa xi yo zu".split()
)
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    _piece block bucket class_id component count decoded digest file fingerprint ids kept label
    license n_tokens n_words original payload predicted range row score size term trains
""".split()


def prose(seed: int, words: int) -> str:
    """Generate prose from random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    sentences = []
    while words > 0:
        length = min(words, rng.randint(6, 18))
        tokens = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        ]
        sentences.append(
            " ".join(tokens).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words -= length
    return "".join(sentences).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text: a navigation menu, all-caps text or symbol-heavy text."""
    tokens = prose(seed, words).split()
    return [" | ".join(tokens), "!! ".join(tokens).upper(), "### ".join(tokens)][
        seed % 3
    ]


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "a",
    "twice the same text",
    "twice the same text",
    "  Leading and   inner spaces, a\ttab\x0band\x0cfeeds \r\nand trailing ones  ",
    "ÄÖÜ STRASSE İstanbul no break   wide   \x1c\x85 é",
    "漢字だけの文章です。句点もあります。 🙂🙃 𝔘𝔫𝔦 \U0010ffff",
    "nul\x00byte nul\x00 nul ▁mark▁ <s> </s> <0x41> <|endoftext|> � it's 12345",
    "same line\nsame line\n same line\n\n\nsame line",
    "echo " * 300,
    " " * 700 + "x" * 3000 + "=" * 700,
    prose(0, 30_000),
]


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters only, then tokenise with :func:`words_of`."""
    return words_of((text or "").translate(_TO_LOWER))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators tolerate name collisions and dotted names."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a three-partition DataFrame with conflicting columns. IDs start at 0 by default."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list:
    """Collect the rows of ``df`` and sort them by ``key``."""
    return sorted(df.collect(), key=lambda row: row[key])


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{get_sample_folder(scale)}/{table_name}.parquet").to_pylist()


def write_corpus(
    folder: Path, texts: Sequence[str | None], labels: Sequence[int | None] = ()
) -> str:
    """Write the documents, pages and labels tables as Parquet and return the folder path."""
    ids = pa.array(range(len(texts)), pa.int64())
    content = pa.array(texts, pa.string())
    nulls = pa.nulls(len(texts), pa.string())
    tables = {
        "documents": {"doc_id": ids, "text": content, "lang": nulls, "source": nulls},
        "pages": {"page_id": ids, "url": nulls, "html": content},
        "labels": {
            "doc_id": ids[: len(labels)],
            "quality": pa.array(labels, pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)
