import random
from itertools import combinations

import pytest

from reshelve.llm import near_duplicates
from reshelve.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    perturb_text,
    frame,
    sorted_tuples,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples

LONG_ORIGINAL = generate_text("long original", 2000)


def replace_words(seed, positions, text=LONG_ORIGINAL):
    return " ".join(
        f"{seed}-{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def brute_force(rows, config):
    def extract_shingles(text):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - config.shingle_words + 1, min(len(tokens), 1)))
        return {tuple(tokens[pos : pos + config.shingle_words]) for pos in starts}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= config.min_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in clusters[a]
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    min_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return sorted_tuples(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def test_clusters_match_brute_force(spark, sample_rows):
    base_words = words("threshold", 22)
    rows = sample_rows + [
        (500, " ".join(base_words)),
        (501, " ".join(base_words[:19])),
        (502, " ".join(base_words[4:])),
    ]
    rows += [
        (503, "Two words"),
        (504, "two\tWORDS\n"),
        (505, "two words more"),
        (506, "É"),
        (507, "é"),
        (None, "é"),
    ]
    rows += [
        (600 + step, " ".join(words("chain", 200)[5 * step :][:100]))
        for step in range(20)
    ]
    config = ChosenPathConfig(shingle_words=3, min_percent=85)
    actual = collect_sorted_tuples(cluster_near_duplicates(frame(spark, rows), config))
    assert actual == brute_force(rows, config)
    component_by_id = {doc_id: component for doc_id, _, component, _ in actual}
    assert [component_by_id[doc_id] for doc_id in (501, 502, 504, 505, 507, 619)] == [
        500,
        502,
        503,
        505,
        507,
        600,
    ]


def test_oversized_nodes_preserve_clusters_with_bounded_comparison_groups(
    spark, monkeypatch
):
    rng = random.Random(1)
    original = generate_text("original", 150)
    footer = generate_text("footer", 60)
    rows = [(n, perturb_text(original, n, rng.randint(1, 6))) for n in range(500)] + [
        (500 + n, original) for n in range(300)
    ]
    rows += [
        (1000 + n, f"{perturb_text(generate_text(n // 2, 30), n, n % 3)} {footer}")
        for n in range(200)
    ]
    max_group_sizes = []
    original_comparisons = near_duplicates._comparisons

    def record_max_group_size(*args):
        groups_df = original_comparisons(*args)
        max_group_sizes.append(
            groups_df.groupBy("anchor", "block")
            .count()
            .groupBy()
            .max("count")
            .first()[0]
        )
        return groups_df

    monkeypatch.setattr(near_duplicates, "_comparisons", record_max_group_size)
    config = ChosenPathConfig(node_limit=48)
    assert collect_sorted_tuples(
        cluster_near_duplicates(frame(spark, rows), config)
    ) == brute_force(rows, config)
    assert max_group_sizes[0] < 250


def test_finds_near_duplicates_matching_only_original_in_large_cluster(spark):
    # Replacing one word rarely changes a MinHash token. Replacing 54 just meets the similarity threshold.
    rows = [(n, replace_words(n, {5 + 6 * n})) for n in range(300)] + [
        (300, LONG_ORIGINAL)
    ]
    rows += [
        (n, replace_words(n, set(random.Random(n).sample(range(2, 1990, 6), 54))))
        for n in range(400, 420)
    ]
    config = ChosenPathConfig(shingle_words=3, min_percent=85, node_limit=32)
    assert [
        component for _, _, component, _ in brute_force([rows[0], rows[-1]], config)
    ] == [0, 419]
    assert [component for _, _, component, _ in brute_force(rows[300:], config)] == [
        300
    ] * 21
    assert collect_sorted_tuples(
        cluster_near_duplicates(frame(spark, rows), config).filter("kept"), "doc_id"
    ) == [(0,)]


def test_finds_near_duplicates_matching_only_one_variant_in_large_cluster(spark):
    rows = [(n, replace_words(n, {5 + 6 * n})) for n in range(300)] + [
        (300, LONG_ORIGINAL)
    ]
    # Each copy just meets the similarity threshold for its source variant, but misses it by one word for the original.
    for n in range(0, 300, 15):
        rows.append(
            (
                400 + n,
                replace_words(
                    -n, set(random.Random(n).sample(range(2, 1990, 6), 54)), rows[n][1]
                ),
            )
        )
    config = ChosenPathConfig(shingle_words=3, min_percent=85, node_limit=32)
    assert all(is_kept for *_, is_kept in brute_force(rows[300:], config))
    assert [
        component for _, _, component, _ in brute_force([rows[285], rows[-1]], config)
    ] == [285, 285]
    assert collect_sorted_tuples(
        cluster_near_duplicates(frame(spark, rows), config).filter("kept"), "doc_id"
    ) == [(0,)]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("kept", 120)
    rows = [
        (3, text),
        (1, perturb_text(text, 1, 1)),
        (1, perturb_text(text, 1, 1)),
        (None, text),
        *edge_case_rows(),
    ]
    expected = {(*row, *CLASHING_COLUMNS) for row in [rows[1], *edge_case_rows()]}
    assert collect_sorted_tuples(
        drop_near_duplicates(frame(spark, rows))
    ) == sorted_tuples(expected)


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_tuples(cluster_near_duplicates(frame(spark, []))) == []


def test_tree_count_grows_with_recall_and_unreachable_recall_raises():
    assert ChosenPathConfig(recall=0.9).trees(3) == 4 < ChosenPathConfig().trees(3)
    with pytest.raises(ValueError, match="cannot reach"):
        ChosenPathConfig(min_percent=10, recall=1 - 1e-9)
