"""Small test corpora. All text is synthetic, including the low-quality samples and special characters."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus some that require quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "document",
        "carried",
        "score",
        "SIZE",
        "position",
        "_part",
        "_salt",
        "copies",
        "target",
        "first",
        "name",
    ),
    *(
        "block",
        "id",
        "kept",
        "n_bytes",
        "digest",
        "node",
        "class_id",
        "held_out",
        "lang_pred",
        "has_letter",
    ),
    *(
        "n_words",
        "n_tokens",
        "quality",
        "ids",
        "offset",
        "col",
        "count",
        "a.b",
        "with space",
    ),
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = None
    source: str | None = None


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Build docs with nulls, empty and long texts, special characters, extreme IDs, and duplicate IDs and rows."""
    return [
        Doc(1, generate_text(1, 80), "aa", "web"),
        Doc(1, generate_text(1, 80), "aa", "web"),
        Doc(1, generate_text(2, 30), "aa", None),
        Doc(2, None),
        Doc(3, "", None, "books"),
        Doc(4, " \t\r\n\x0b\x0c "),
        Doc(None, generate_text(1, 80), "aa", "web"),
        Doc(None, None),
        Doc(
            -(2**63),
            "É é\u00a0nbsp\u2003em \x00nul 😀😀 漢字 it's 12,5% <|endoftext|> e\u0301\x85\x1c",
            None,
            "é",
        ),
        Doc(2**63 - 1, "One", "aa", ""),
        Doc(7, generate_text(3, 40_000), "aa", "books"),
        Doc(8, "x" * 20_000 + " " + "ab " * 3_000, None, "web"),
        Doc(9, "12 + 34 = 46"),
    ]


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
