import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from reshelve.llm.arrays import run_start_mask
from reshelve.llm.queries import repeated_string_removal
from reshelve.llm.suffix_array import multikey_quicksort, remove_repeated_strings
from tests.llm.corpus import perturb_text, frame, sorted_tuples, generate_text
from tests.support import collect_rows, session_settings, collect_sorted_tuples


def brute_force(rows, length):
    """Yield each row's document ID, UTF-8 bytes, removed byte spans and retained segments."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        segments = [
            (is_removed, list(positions))
            for is_removed, positions in groupby(
                range(len(text)), removed_mask.__getitem__
            )
        ]
        spans = [
            (positions[0], positions[-1] + 1)
            for is_removed, positions in segments
            if is_removed
        ]
        yield doc_id, text, spans, [
            text[positions[0] : positions[-1] + 1]
            for is_removed, positions in segments
            if not is_removed
        ]


def assert_matches_brute_force(spark, rows, length):
    actual = [
        (
            row["doc_id"],
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept_bytes"],
            row["kept_text"],
        )
        for row in collect_rows(remove_repeated_strings(frame(spark, rows), length))
    ]
    expected = [
        (
            doc_id,
            spans,
            b"".join(retained_segments),
            "".join(segment.decode(errors="ignore") for segment in retained_segments),
        )
        for doc_id, _, spans, retained_segments in brute_force(rows, length)
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_multikey_quicksort_sorts_within_partitions_and_marks_ties():
    rng = np.random.default_rng(1)
    keys = rng.integers(3, size=(3000, 5)).astype(np.uint64)
    partition_ids = np.sort(rng.integers(40, size=3000))
    order, is_run_start = multikey_quicksort(keys, run_start_mask(partition_ids))
    rows = np.column_stack([partition_ids, keys]).tolist()
    assert [rows[i] for i in order] == sorted(rows)
    assert (
        is_run_start.tolist()
        == run_start_mask(partition_ids[order], *keys[order].T).tolist()
    )


def test_removal_report_matches_brute_force(spark, tiny, sample_rows):
    rows = [row for row in sample_rows if row[0] is not None and 0 <= row[0] < 9000]
    assert collect_sorted_tuples(repeated_string_removal(spark, tiny)) == sorted_tuples(
        (
            doc_id,
            len(text),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(b"".join(retained_segments)).hexdigest(),
        )
        for doc_id, text, spans, retained_segments in brute_force(rows, 200)
    )


def test_handles_frequent_passages_and_edge_cases_across_bucket_boundaries(
    spark, sample_rows
):
    passage = generate_text("passage", 90)
    ascii_text = "".join(random.Random(1).choices("abcdefgh", k=400))
    rows = sample_rows[-40:] + [
        (
            n,
            f"{generate_text(n, 9)} {perturb_text(passage, n, n % 4)} {generate_text(-n, 9)}",
        )
        for n in range(150)
    ]
    rows += [
        (200, f"A{ascii_text[:200]}B"),
        (201, ascii_text[:200]),
        (202, f"A{ascii_text[201:]}B"),
        (203, f"C{ascii_text[201:]}D"),
    ]
    rows += [
        (204, "y" * 200),
        (205, "z" * 201),
        (206, "head " + "tick tock " * 60 + "tail"),
        (207, generate_text(7, 30) * 2),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("length", [2, 21])
def test_small_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    alphabet = (
        "aé" if length > 2 else [chr(code_point) for code_point in range(0x21, 0x250)]
    )
    assert_matches_brute_force(
        spark,
        [
            (n, "".join(rng.choices(alphabet, k=rng.randint(0, 4 * length))))
            for n in range(90)
        ],
        length,
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 200)
