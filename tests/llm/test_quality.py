import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reshelve.llm.boosted_trees import fit_forest
from reshelve.llm.frames import read_table
from reshelve.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import CLASHING_COLUMNS, frame, sorted_tuples, generate_text
from tests.support import collect_sorted_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(doc_id, text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_trees_learn_interaction_and_stay_monotonic_with_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.random((6000, 3))
    true_labels = (features[:, 0] - features[:, 1] > 0) & (
        abs(features[:, 2] - 0.5) < 0.4
    )
    forest = fit_forest(
        features[:4000],
        (true_labels ^ (rng.random(6000) < 0.15))[:4000],
        trends=[1, -1, 0],
    )
    assert (
        (forest.probability(features[4000:]) > 0.5) == true_labels[4000:]
    ).mean() > 0.93
    for feature_idx, direction in enumerate([1, -1]):
        for delta in (0.01, 0.3):
            assert (
                direction
                * (
                    forest.log_odds(features + delta * np.eye(3)[feature_idx])
                    - forest.log_odds(features)
                )
                > -1e-9
            ).all()


def test_statistics_match_brute_force_and_only_base_rules_apply_without_labels(
    spark, sample_rows
):
    texts = [
        "a b\n \n \na b\na b \r\n<a b>",
        "a a a a",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    texts += [
        f"{generate_text(2, 25)} {generate_text(3, gap_length)} {generate_text(2, 25)}"
        for gap_length in (49, 50)
    ]
    rows = sample_rows + list(enumerate(texts, 500))
    docs_df = frame(spark, rows)
    model = fit_quality_model(
        docs_df, frame(spark, [(None, 0), (1, None), (-1, 0)], LABELS_SCHEMA)
    )
    expected = [brute_force(*row) for row in rows]
    assert collect_sorted_tuples(
        score_quality(docs_df, model), *BASE_COLUMNS, "kept"
    ) == sorted_tuples((*stats, not stats[-1]) for stats in expected)
    retained_rows = [
        (*row, *CLASHING_COLUMNS) for row, stats in zip(rows, expected) if not stats[-1]
    ]
    assert collect_sorted_tuples(drop_low_quality(docs_df, model)) == sorted_tuples(
        retained_rows
    )


def test_model_accuracy_on_holdout_set(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 3 == 0
    scored_df = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, labels_df.filter(~is_holdout), max_labelled_rows=250
        ),
    )
    predictions = collect_sorted_tuples(
        scored_df.filter("not base_failed").join(
            labels_df.filter(is_holdout), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert Counter(predictions)[0, False] >= 5
    assert sum(label == predicted for label, predicted in predictions) >= 0.97 * len(
        predictions
    )


def test_empty_inputs_return_no_rows(spark):
    docs_df = frame(spark, [])
    assert (
        collect_sorted_tuples(
            score_quality(
                docs_df, fit_quality_model(docs_df, frame(spark, [], LABELS_SCHEMA))
            )
        )
        == []
    )
