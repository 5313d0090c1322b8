import random
from collections import defaultdict
from itertools import combinations

from reshelve.llm.strays import assign_outlier_tiles

MEMBERS_SCHEMA = (
    "anchor long, set_id long, size long, differences array<long>, stray boolean"
)
BASE_SET = set(range(40))


def linked(a, b):
    return 100 * len(a & b) >= 80 * len(a | b)


def collect_tiles(spark, token_sets):
    rows = [
        (0, n, len(tokens), sorted(tokens ^ BASE_SET), not linked(tokens, BASE_SET))
        for n, tokens in enumerate(token_sets)
    ]
    tiles = defaultdict(list)
    for tile, set_id in assign_outlier_tiles(
        spark.createDataFrame(rows + rows[:20], MEMBERS_SCHEMA), 80, block_size=8
    ).collect():
        tiles[tile].append(set_id)
    return [sorted(members) for members in tiles.values()]


def test_outliers_share_a_bounded_tile_with_every_similar_set(spark):
    rng = random.Random(3)
    removed_sets = [set(rng.sample(range(14), rng.randint(0, 7))) for _ in range(200)]
    token_sets = [
        BASE_SET - removed | set(rng.sample(range(100, 112), rng.randint(0, 7)))
        for removed in removed_sets
    ]
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if linked(token_sets[a], token_sets[b])
        and not (linked(token_sets[a], BASE_SET) and linked(token_sets[b], BASE_SET))
    }
    tiles = collect_tiles(spark, token_sets)
    assert len(expected_pairs) > 100
    assert expected_pairs <= {
        pair for members in tiles for pair in combinations(members, 2)
    }
    assert all(len(set(members)) == len(members) <= 32 for members in tiles)


def test_common_difference_does_not_group_dissimilar_outliers(spark):
    token_sets = [
        BASE_SET - {0} | {100, *range(1000 * n, 1000 * n + 10)} for n in range(1, 200)
    ]
    assert {
        member
        for members in collect_tiles(spark, [*token_sets, token_sets[0] - {1}])
        for member in members
    } == {0, 199}


def test_group_without_outliers_returns_no_tiles(spark):
    assert (
        collect_tiles(spark, [BASE_SET, BASE_SET - {1}, BASE_SET - {1, 2}])
        == collect_tiles(spark, [])
        == []
    )
