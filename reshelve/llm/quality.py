"""Document quality filtering: two heuristic rules plus a boosted-tree classifier over per-document statistics."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.llm.arrays import GOLDEN_RATIO_64, run_start_mask, segment_sums
from reshelve.llm.boosted_trees import Forest, fit_forest
from reshelve.llm.frames import text_udf, with_struct_fields
from reshelve.llm.texts import Texts, Words, byte_class
from reshelve.operators.tuning import repartition_small_input

SYMBOLS = byte_class(b"#*$%&|<>")
CAPITALS = byte_class(string.ascii_uppercase.encode())
DIGITS = byte_class(string.digits.encode())
PUNCTUATION = byte_class(string.punctuation.encode())
_LINE_FEED = byte_class(b"\n")
_UTF8_CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))

REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_short_words",
)
# Maps each (numerator, denominator) ratio to its monotonic constraint: -1 means a higher value never raises the score.
FEATURE_TRENDS = {
    ("n_symbols", "word_chars"): -1,
    ("n_capitals", "word_chars"): -1,
    ("n_digits", "word_chars"): -1,
    ("n_dup_lines", "n_lines"): -1,
    ("n_repeat_words", "n_words"): -1,
    ("n_punctuation", "word_chars"): 0,
    ("n_short_words", "n_words"): 0,
    ("word_chars", "n_words"): 0,
    ("n_words", "n_lines"): 0,
}
_STATISTIC_FIELDS = ", ".join(f"{name} long" for name in STATISTICS)

Statistics = dict[str, np.ndarray]


@dataclass(frozen=True)
class BaseRules:
    """Rules that reject a document regardless of model score: too few words, or too many in repeated trigrams."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, statistics: Statistics) -> np.ndarray:
        n_words = statistics["n_words"]
        return (n_words < self.min_words) | (
            100 * statistics["n_repeat_words"] > self.max_repeat_percent * n_words
        )


def _line_counts(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(texts.mask(_LINE_FEED))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_words], ends[has_words]
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    hashes = texts.hash_ranges(starts, ends)
    is_duplicate = ~run_start_mask(text_idx, hashes[np.lexsort([hashes, text_idx])])
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx[is_duplicate], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    n_windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = np.flatnonzero(words.leading(n_windows))
    keys = words.shingles(REPEAT_WINDOW)[starts] + np.repeat(
        np.arange(len(n_windows), dtype=np.uint64) * GOLDEN_RATIO_64, n_windows
    )
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_start_mask(keys[order]))
    repeat_starts = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
    covered = np.zeros(len(words.starts), bool)
    covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(covered, words.offsets)


def _compute_statistics(values: pa.Array) -> Statistics:
    texts = Texts(values)
    words = texts.words()
    word_lengths = words.ends - words.starts
    n_lines, n_dup_lines = _line_counts(texts, words)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths, words.offsets)
        - texts.count(_UTF8_CONTINUATION),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": texts.count(CAPITALS),
        "n_digits": texts.count(DIGITS),
        "n_punctuation": texts.count(PUNCTUATION),
        "n_short_words": segment_sums(word_lengths <= SHORT_WORD_BYTES, words.offsets),
    }


def _build_features(statistics: Statistics) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numer] / np.maximum(statistics[denom], 1)
            for numer, denom in FEATURE_TRENDS
        ]
    )


def _score_texts(
    values: pa.Array, model: Forest, rules: BaseRules, min_score: float
) -> pa.Array:
    statistics = _compute_statistics(values)
    failed = rules.failed(statistics)
    score = model.probability(_build_features(statistics))
    predictions = {
        "base_failed": failed,
        "score": score,
        "kept": ~failed & (score >= min_score),
    }
    return pa.record_batch(statistics | predictions).to_struct_array()


def _quality_udf(model: Forest, rules: BaseRules, min_score: float) -> Column:
    fields = f"{_STATISTIC_FIELDS}, base_failed boolean, score double, kept boolean"
    return text_udf(
        partial(_score_texts, model=model, rules=rules, min_score=min_score), fields
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    max_labelled_rows: int = 20_000,
) -> Forest:
    """Train a classifier on documents that pass the base rules, using ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_labelled_rows`` labels are sampled by id hash and broadcast, and their documents' statistics are
    collected to the driver. Null labels and ids are ignored, and a document with conflicting labels counts as low
    quality. Without labels, the model rejects nothing.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    train_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    train_labels = train_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled_rows
    )
    stats_col = text_udf(
        lambda values: pa.record_batch(_compute_statistics(values)).to_struct_array(),
        _STATISTIC_FIELDS,
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(train_labels), "doc_id")
    sample = sample.select("doc_id", "label", stats_col.alias("measured")).select(
        "doc_id", "label", "measured.*"
    )
    table = sample.orderBy(*sample.columns).limit(max_labelled_rows).toArrow()
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    passed = ~rules.failed(statistics)
    return fit_forest(
        _build_features(statistics)[passed],
        table["label"].to_numpy()[passed],
        list(FEATURE_TRENDS.values()),
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    rules: BaseRules = BaseRules(),
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``STATISTICS`` of each full ``text``, ``base_failed``, the model's ``score`` and the ``kept`` flag.

    Words are split on ASCII whitespace. Rows are scored independently without a shuffle, so duplicate rows and null ids
    pass through, and an empty table stays empty. A null or empty text has no words and fails the base rules. The
    ``min_score`` threshold is inclusive. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        repartition_small_input(docs), _quality_udf(model, rules, min_score)
    )


def drop_low_quality(
    docs: DataFrame,
    model: Forest,
    rules: BaseRules = BaseRules(),
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, with the input columns unchanged."""
    return repartition_small_input(docs).filter(
        _quality_udf(model, rules, min_score)["kept"]
    )
