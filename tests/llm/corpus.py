"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer

SYLLABLES = [
    "ba",
    "ré",
    "ti",
    "on",
    "ka",
    "lu",
    "ß",
    "mo",
    "zen",
    "qui",
    "語",
    "dor",
    "fi",
    "ya",
]
# Column names that collide with the operators' output or internal columns.
CLASHING_COLUMNS = [
    "row",
    "id_key",
    "kept",
    "spans",
    "start",
    "length",
    "labels",
    "score",
    "N_WORDS",
    "count",
    "a.b",
]


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def perturb_text(text: str, seed: object, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced or deleted."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = words(rng.random(), rng.randint(0, 1))
    return " ".join(tokens)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty, blank and very long texts; null, duplicate and negative IDs; duplicate rows."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\v\f\r "),
        (9003, generate_text("long", 40_000)),
        (9004, "x" * 3000),
        (9005, "\x00\u00a0É\u2003<|endoftext|> 🙂\r\n"),
        (None, generate_text("no id", 70)),
        (None, None),
        (9006, generate_text("shared id", 70)),
        (9006, generate_text("same id, other text", 70)),
        (-9007, generate_text("repeated row", 70)),
        (-9007, generate_text("repeated row", 70)),
    ]


def frame(spark, rows, schema: str = "doc_id long, text string"):
    """Create a multi-partition DataFrame from the rows, with CLASHING_COLUMNS appended."""
    extra_schema = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    return spark.createDataFrame(
        [(*row, *CLASHING_COLUMNS) for row in rows], f"{schema}, {extra_schema}"
    )


def sorted_tuples(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids
