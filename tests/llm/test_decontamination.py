import re

import pytest

from reshelve.llm import decontamination
from reshelve.llm.decontamination import drop_contaminated, flag_contamination
from reshelve.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    frame,
    sorted_tuples,
    edge_case_rows,
    generate_text,
)
from tests.support import read_table, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} more than {0}. "
    "If {0} walks {2} {4} again, how far behind is {1} then?"
)
INCONSISTENT_QUESTION = "Cy walks 4 km to the market and Di walks 5 km more than Ed. If Flo walks 6 feet again, how far behind is Di then?"
ARITHMETIC_QUESTION = "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15."
BENCHMARK = [
    (1, QUESTION_TEMPLATE.format("Ada", "Bo", 3, 12, "miles")),
    (2, ARITHMETIC_QUESTION),
    (3, "which river is the longest?"),
]


@pytest.mark.parametrize(
    "broadcast_windows", [decontamination.MAX_BROADCAST_WINDOWS, 0]
)
def test_flags_reparameterised_items_only_with_consistent_slot_values(
    spark, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    original = BENCHMARK[0][1]
    cases = [
        (original, [1], False),
        (original.upper().replace(" ", "!! "), [1], False),
        (original.lower(), [1], False),
        (" ".join(original.split()[3:17]), [1], False),
        (" ".join(original.split()[3:14]), [], False),
        (
            QUESTION_TEMPLATE.format("Émile", "Yusuf", "1,250.5", "seven", "km"),
            [1],
            True,
        ),
        (INCONSISTENT_QUESTION, [], False),
        (ARITHMETIC_QUESTION, [2], False),
        ("Add " + " ".join(map(str, range(40, 70))), [], False),
        ("so which river is the longest", [3], False),
    ]
    docs_df = frame(
        spark,
        [
            (n, f"{generate_text(n, 30)} {text} {generate_text(-n, 30)}")
            for n, (text, _, _) in enumerate(cases)
        ],
    )
    flagged_df = flag_contamination(docs_df, frame(spark, BENCHMARK, ITEMS_SCHEMA))
    expected = [
        (n, bool(item_ids), item_ids, reparameterised)
        for n, (_, item_ids, reparameterised) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            flagged_df, "doc_id", "contaminated", "item_ids", "reparameterised"
        )
        == expected
    )


@pytest.mark.parametrize(
    "broadcast_windows", [decontamination.MAX_BROADCAST_WINDOWS, 0]
)
def test_flags_reparameterised_slot_heavy_items(spark, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    # These questions are synthetic.
    speed_question = (
        "Tom drove 120 km in 2 hours and Ann drove 90 km in 3 hours. Who was faster?"
    )
    cases = [
        (speed_question, [1], False),
        (
            "Raj drove 75 miles in 4 days and Eva drove 60 miles in 5 days. Who was faster?",
            [1],
            True,
        ),
        (
            "Raj drove 75 miles in 4 days and Raj drove 60 feet in 5 weeks. Raj was faster?",
            [],
            False,
        ),
        ("Raj drove 75 miles in 4 days and Eva stayed at home.", [], False),
        ("What is 31 times 9?", [2], True),
        (
            "Oslo 75 km 4 hours Rome 60 km 5 hours Bern 30 km 1 hour Riga 20 km 2 hours",
            [],
            False,
        ),
    ]
    docs_df = frame(
        spark,
        [
            (n, f"{generate_text(n, 30)} {text} {generate_text(-n, 30)}")
            for n, (text, _, _) in enumerate(cases)
        ],
    )
    flagged_df = flag_contamination(
        docs_df,
        frame(spark, [(1, speed_question), (2, "What is 12 times 7?")], ITEMS_SCHEMA),
    )
    expected = [
        (n, item_ids, reparameterised, float(bool(item_ids)))
        for n, (_, item_ids, reparameterised) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            flagged_df, "doc_id", "item_ids", "reparameterised", "coverage"
        )
        == expected
    )


def test_benchmark_leaks_match_brute_force_ngram_overlap(spark, data_root):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+", text.casefold())
        return set(zip(*(tokens[offset:] for offset in range(13))))

    data_dir = str(data_root / "sf0.01")
    item_ngrams = {
        item["item_id"]: extract_ngrams(item["text"])
        for item in read_table(data_dir, "benchmark")
    }
    doc_ngrams = {
        doc["doc_id"]: extract_ngrams(doc["text"])
        for doc in read_table(data_dir, "documents")
    }
    expected = [
        (
            doc_id,
            sorted(item_id for item_id in item_ngrams if ngrams & item_ngrams[item_id]),
        )
        for doc_id, ngrams in doc_ngrams.items()
    ]
    assert collect_sorted_tuples(
        benchmark_leaks(spark, data_dir), "doc_id", "item_ids"
    ) == sorted_tuples(expected)
    assert sum(bool(item_ids) for _, item_ids in expected) > 10


def test_drops_only_contaminated_rows_with_edge_case_inputs(spark):
    contaminated_rows = [
        (None, ARITHMETIC_QUESTION),
        (9006, ARITHMETIC_QUESTION),
        (9006, ARITHMETIC_QUESTION),
        (1, generate_text(1, 40_000) + " which river is the longest"),
    ]
    items_df = frame(
        spark,
        [
            (None, ARITHMETIC_QUESTION),
            BENCHMARK[2],
            BENCHMARK[2],
            (4, None),
            (5, ""),
            (6, "É"),
        ],
        ITEMS_SCHEMA,
    )
    clean_df = drop_contaminated(
        frame(spark, edge_case_rows() + contaminated_rows), items_df
    )
    assert collect_sorted_tuples(clean_df) == sorted_tuples(
        (*row, *CLASHING_COLUMNS) for row in edge_case_rows()
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_sorted_tuples(
            flag_contamination(frame(spark, []), frame(spark, BENCHMARK, ITEMS_SCHEMA))
        )
        == []
    )
    flagged_df = flag_contamination(
        frame(spark, [(1, ARITHMETIC_QUESTION)]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(flagged_df, "contaminated") == [(False,)]
