"""Tests for clustering, pointer resolution, edit distance and set similarity against brute-force results.

All inputs are synthetic.
"""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reshelve.operators import graph, set_similarity, spelling
from reshelve.operators.graph import cluster_by_shared_keys, resolve_pointers
from reshelve.operators.set_similarity import find_most_similar_sets
from reshelve.operators.spelling import find_closest_entry, join_within_one_edit
from reshelve.plans.duplicates import patron_account_matches
from tests.brute_force.duplicates import (
    find_best_matches,
    connected_components,
    edit_distance,
)
from tests.support import collect_sorted_tuples, write_delivery


def test_clusters_span_partitions_paths_and_hubs(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", 100)
    rng = random.Random(0)
    nodes = [-(2**63), 2**63 - 1, 0, *rng.sample(range(1, 10**12), 2997)]
    linked_groups = [nodes[i : i + 2] for i in range(1000)] + [nodes[1100:2100]]
    linked_groups += [rng.sample(nodes[2100:], 2) for _ in range(400)]
    node_keys_df = spark.createDataFrame(
        [(node, key) for key, group in enumerate(linked_groups) for node in group],
        "node long, key int",
    )
    clustered_df = cluster_by_shared_keys(
        spark.createDataFrame([(node,) for node in nodes], "node long"), node_keys_df
    )
    actual = collect_sorted_tuples(
        clustered_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert {frozenset(members) for (members,) in actual} == set(
        map(frozenset, connected_components(nodes, linked_groups).values())
    )


def test_clustering_ignores_keys_shared_by_too_many_nodes(spark):
    node_keys_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "b")],
        "node long, key string",
    )
    component_by_node = dict(
        collect_sorted_tuples(
            cluster_by_shared_keys(
                node_keys_df.select("node").distinct(), node_keys_df, max_holders=2
            )
        )
    )
    assert (
        component_by_node[1] == component_by_node[2]
        and len(set(component_by_node.values())) == 4
    )


@pytest.mark.parametrize("chain_length", [0, 1, 2, 300])
def test_resolve_pointers_finds_roots_and_returns_null_for_cycles(spark, chain_length):
    chain = [(node, node - 1) for node in range(1, chain_length + 1)]
    cycle_with_tail = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -4)]
    resolved_df = resolve_pointers(
        spark.createDataFrame(chain + cycle_with_tail, "node long, target long")
    )
    expected = [(node, None, None) for node in range(-5, 0)] + [
        (node, 0, node) for node, _ in chain
    ]
    assert collect_sorted_tuples(resolved_df, "node", "target", "hops") == expected


def generate_short_texts(seed):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("aé😀", k=rng.randint(0, 6))) for _ in range(250)}
    )


def test_fuzzy_join_finds_all_pairs_within_one_edit_per_block(spark):
    left, right = (
        [(i % 2, text) for i, text in enumerate(generate_short_texts(seed))]
        for seed in (1, 2)
    )
    pairs_df = join_within_one_edit(
        spark.createDataFrame(left, "block int, a string"),
        spark.createDataFrame(right, "block int, b string"),
        "block",
        "a",
        "b",
    )
    all_pairs = [
        (block, a, b, edit_distance(a, b))
        for block, a in left
        for right_block, b in right
        if block == right_block
    ]
    assert collect_sorted_tuples(pairs_df) == sorted(
        pair for pair in all_pairs if pair[3] <= 1
    )


@pytest.mark.parametrize("direct_partners", [0, 3, 10_000])
def test_fuzzy_join_finds_edits_at_any_position_and_string_length(
    spark, monkeypatch, as_if_large, direct_partners
):
    monkeypatch.setattr(spelling, "MAX_DIRECT_PARTNERS", direct_partners)
    words = ["aé😀defghijklmn"[:length] for length in range(15)]
    edits = [("", 1), ("x", 1), ("x", 0), ("xx", 1)]
    edited = {
        word[:pos] + inserted + word[pos + n_deleted :]
        for word in words
        for pos in range(15)
        for inserted, n_deleted in edits
    }
    left, right = (
        [(None, "aé"), (1, None), *((1, text) for text in sorted(side))]
        for side in (words, edited)
    )
    input_dfs = spark.createDataFrame(
        left, "block int, a string"
    ), spark.createDataFrame(right, "block int, b string")
    all_pairs = [(1, a, b, edit_distance(a, b)) for a in words for b in edited]
    assert collect_sorted_tuples(
        join_within_one_edit(*input_dfs, "block", "a", "b")
    ) == sorted(pair for pair in all_pairs if pair[3] <= 1)


def test_generates_deletion_variants_only_for_frequent_prefixes_or_suffixes(spark):
    similar_texts = [f"visitor number {i:03d}" for i in range(200)]
    texts_df = spark.createDataFrame(
        [(1, text) for text in [*similar_texts, "a text of its own"]],
        "block int, a string",
    )
    with patch.object(
        spelling, "_deletion_variants", wraps=spelling._deletion_variants
    ) as variants_spy:
        pairs_df = join_within_one_edit(
            texts_df, texts_df.toDF("block", "b"), "block", "a", "b"
        )
    assert [call.args[0].count() for call in variants_spy.call_args_list] == [200, 200]
    assert pairs_df.count() == 200 * (1 + 1 + 9 + 9) + 1


def test_account_matches_skip_null_keys_and_count_duplicate_rows(spark, tmp_path):
    # Synthetic test data, not real people.
    people = [
        (1, "Oak", "9"),
        (1, "Oak", "9"),
        (2, " OAKS", "9"),
        (3, None, "9"),
        (4, "Oak", None),
        (5, "Oak", ""),
    ]
    data_dir = write_delivery(
        tmp_path,
        patrons=[
            {
                "row_no": row_id,
                "last_name": name,
                "first_name": "Al",
                "postal_code": code,
            }
            for row_id, name, code in people
        ],
        accounts=[
            {
                "id": row_id,
                "family_name": name,
                "first_given_name": "Al",
                "addresses": [None, {"post_code": code}],
            }
            for row_id, name, code in people
        ],
    )
    assert collect_sorted_tuples(patron_account_matches(spark, data_dir)) == [
        (1, 1, 0, 3),
        (2, 2, 0, 3),
    ]
    assert (
        collect_sorted_tuples(
            patron_account_matches(
                spark, [write_delivery(tmp_path / "empty", accounts=[]), data_dir]
            )
        )
        == []
    )


def test_closest_entry_breaks_ties_lexicographically(spark):
    texts = generate_short_texts(3)
    entries = generate_short_texts(4)[::25]
    dictionary_df = spark.createDataFrame(
        [(entry,) for entry in [None, *entries, *entries]], "name string"
    )
    result_df = find_closest_entry(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        dictionary_df,
        2,
    )
    nearest = [
        min((edit_distance(text, entry), entry) for entry in entries) for text in texts
    ]
    expected = [
        (text, *(pair if pair[0] <= 2 else (None, None)))
        for text, pair in zip(texts, nearest)
    ]
    assert (
        collect_sorted_tuples(result_df, "text", "distance", "suggestion") == expected
    )


def create_word_sets_df(spark, word_sets):
    return spark.createDataFrame(
        [(set_id, sorted(words)) for set_id, words in word_sets.items()],
        "id long, words array<string>",
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_most_similar_sets_match_brute_force_for_small_and_large_sets(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = [f"w{i}" for i in range(120)]
    base_sets = [rng.sample(vocabulary, rng.randint(0, 40)) for _ in range(60)]
    base_sets += [rng.sample(vocabulary[:15], rng.randint(1, 12)) for _ in range(60)]

    def generate_variant():
        return frozenset(
            [word for word in rng.choice(base_sets) if rng.random() < 0.9]
            + rng.sample(vocabulary, rng.randint(0, 2))
        )

    left, right = (
        {set_id: generate_variant() for set_id in range(600)} for _ in range(2)
    )
    expected = find_best_matches(left, right, threshold)
    actual = collect_sorted_tuples(
        find_most_similar_sets(
            create_word_sets_df(spark, left),
            create_word_sets_df(spark, right),
            threshold,
        )
    )
    assert [set_id for set_id, _, _ in actual] == sorted(expected) != []
    assert all(
        similarity == expected[set_id][0] and match in expected[set_id][1]
        for set_id, match, similarity in actual
    )


def test_near_duplicate_titles_avoid_pairwise_comparison(spark):
    """A pairwise comparison of these sets would evaluate 400 million pairs."""
    common_words = F.lit([f"w{i:02}" for i in range(14)])
    left_df, right_df = (
        spark.range(20_000).select(
            "id",
            F.array_append(common_words, F.concat(F.lit(side), "id")).alias("words"),
        )
        for side in "xy"
    )
    assert collect_sorted_tuples(
        find_most_similar_sets(left_df, right_df, 0.7).groupBy("similarity").count()
    ) == [(14 / 16, 20_000)]


def test_long_titles_with_small_vocabulary_generate_few_candidate_pairs(
    spark, monkeypatch
):
    """With 8,000 titles per side, joining on individual rare words would generate eight million pairs."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(200)]
    left, right = (
        {set_id: rng.sample(vocabulary, 12) for set_id in range(8000)} for _ in range(2)
    )
    left |= {set_id: [*right[set_id][:10], "extra", "words"] for set_id in range(100)}
    candidate_dfs = []
    original_candidate_pairs = set_similarity.candidate_pairs

    def capture_candidate_pairs(*args):
        candidate_dfs.append(original_candidate_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(set_similarity, "candidate_pairs", capture_candidate_pairs)
    actual = collect_sorted_tuples(
        find_most_similar_sets(
            create_word_sets_df(spark, left), create_word_sets_df(spark, right), 0.7
        )
    )
    assert actual == [(set_id, set_id, 10 / 14) for set_id in range(100)]
    assert candidate_dfs[0].count() < 2 * len(left)
