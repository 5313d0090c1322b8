"""Near-duplicate document clustering with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document is represented by its set of word shingles, and identical sets are deduplicated before the join. A set's
signature holds its MinHash values: the minimum shingle under each of many hash functions. A small edit to a long text
often changes none of them, so the signature ends with checksums that distinguish an original from its edited copies.

1. Each of several independent trees assigns a set to a node keyed by a few of its MinHash values.
2. Small nodes are compared pairwise: first by signature, then the remaining candidates by their full shingle sets.
3. Oversized nodes are split into child nodes on additional MinHash values. Values that most members share would not
   separate them and are skipped. Members that consist mostly of such values (dense members) are near-duplicates of
   one text, and are also compared with the node's most central members, which takes linear time.
4. Dense members still not connected to the anchor are outliers. An exact search finds their edges in the whole group.
5. Each comparison emits a spanning forest of verified matches, and these edges are merged into connected components.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshelve.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    binary_buffers,
    columns_to_numpy,
    expand_counts,
    mix64,
    counts_to_offsets,
    run_start_mask,
    run_slices,
    rebatch_by_keys,
)
from reshelve.llm.frames import (
    NULL_ID,
    ROW_KEY,
    join_by_row_key,
    keyed_rows,
    keyed_texts,
    row_key_columns,
    bloom_filtered_join,
    text_udf,
    working_steps,
)
from reshelve.llm.strays import assign_outlier_tiles
from reshelve.llm.texts import Texts
from reshelve.operators.graph import connected_components, min_reachable_nodes
from reshelve.operators.joins import lookup_join
from reshelve.operators.shaping import union_all
from reshelve.operators.tuning import repartition_small_input
from reshelve.storage.scratch import materialize

NUM_HASH_FUNCTIONS = 128
NUM_CHECKSUMS = 32
# The top levels of a tree are always oversized, so up to this many are collapsed into one step, without a shuffle.
ROOT_LEVELS = 3
# Each member of an oversized node branches on this many MinHash values, skipping any shared by more than this fraction.
BRANCHING_FACTOR = 4
COMMON_TOKEN_FRACTION = 2 / 3
NUM_CENTRAL_MEMBERS = 8
# Set intersections use matrix multiplication, in chunks of this many sets against a matrix of this many cells.
SETS_PER_MATMUL = 512
CELLS_PER_MATMUL = 1 << 21

_HASH_MULTIPLIERS = mix64(
    np.arange(1, NUM_HASH_FUNCTIONS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
).astype(np.uint32) | np.uint32(1)
# Move types: route members to a child node, to a full set comparison, or to a comparison with the central members.
_BRANCH, _COMPARE, _DENSE = range(3)
_MOVES_SCHEMA = "move long, node long, block long, members array<struct<set_id:long,shared:long,signature:binary>>"
# Sentinel block id for a self-contained comparison, as opposed to one block of an oversized node.
_UNSPLIT_BLOCK = -1
_COMPARISON_SCHEMA = "anchor long, set_id long, linked long, size long, stray boolean, differences array<long>"


@dataclass(frozen=True)
class ChosenPathConfig:
    """Join settings. Sets of ``shingle_words``-word shingles match at a Jaccard similarity of ``min_percent`` or more.

    The number of trees is chosen so that a pair at the threshold shares a node below the root with probability
    ``recall``. A node with more than ``node_limit`` members is oversized. No match is missed among the near-duplicates
    of one text that dominate such a node. Its other members branch further, so a tree can still separate them, and
    their recall is slightly lower.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.99999
    node_limit: int = 256

    def __post_init__(self) -> None:
        if not (
            10 <= self.min_percent <= 100
            and 0 < self.recall < 1
            and self.trees(1) <= NUM_HASH_FUNCTIONS
        ):
            raise ValueError(
                f"{NUM_HASH_FUNCTIONS} hash functions cannot reach this recall at this threshold"
            )

    def trees(self, levels: int) -> int:
        miss_prob = 1 - (self.min_percent / 100) ** levels
        return ceil(log(1 - self.recall) / log(miss_prob)) if miss_prob else 1

    def root_nodes(self) -> Column:
        """Return the initial node id of a ``signature`` in each tree. The trees use disjoint hash functions for it."""
        levels = max(
            n
            for n in range(1, ROOT_LEVELS + 1)
            if n * self.trees(n) <= NUM_HASH_FUNCTIONS
        )
        paths = [
            F.substring("signature", 2 * levels * tree + 1, 2 * levels)
            for tree in range(self.trees(levels))
        ]
        return F.array(
            *(F.xxhash64(F.lit(tree), path) for tree, path in enumerate(paths))
        )

    def min_agreement(self) -> int:
        """Return the number of MinHash values that a pair at the threshold shares with probability ``recall``."""
        p, n = self.min_percent / 100, NUM_HASH_FUNCTIONS
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= 1 - self.recall for prob in cdf)


def _shingle_sets(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    words = Texts(values, lower_case=True).words()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = words.shingles(width)[words.leading(counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], counts_to_offsets(is_first)[offsets]


def _serialize_shingle_sets(values: pa.Array, width: int) -> pa.Array:
    shingles, offsets = _shingle_sets(values, width)
    return binary_array(shingles, 8 * offsets)


def _checksums(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash-partition each set's shingles into ``NUM_CHECKSUMS`` buckets and compute a 16-bit checksum per bucket."""
    bucket = (
        np.repeat(np.arange(len(sizes)) * NUM_CHECKSUMS, sizes)
        + shingles.astype(np.uint8) % NUM_CHECKSUMS
    )
    sums = np.bincount(
        bucket, weights=shingles >> np.uint64(48), minlength=len(sizes) * NUM_CHECKSUMS
    )
    return sums.astype(np.int64).astype("<u2").reshape(-1, NUM_CHECKSUMS)


def _compute_sketches(values: pa.Array, width: int) -> pa.Array:
    shingles, offsets = _shingle_sets(values, width)
    sizes = np.diff(offsets)
    shingles32 = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    signatures = np.zeros((len(sizes), NUM_HASH_FUNCTIONS), "<u2")
    minhashes = np.array(
        [
            np.minimum.reduceat(shingles32 * multiplier, offsets[non_empty])
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
    signatures[non_empty] = minhashes.T.astype("<u2")
    digests = [
        hashlib.blake2b(shingles[start:end], digest_size=16).digest()
        for start, end in pairwise(offsets)
    ]
    signatures = np.hstack([signatures, _checksums(shingles, sizes)])
    signature = binary_array(
        signatures, np.arange(len(sizes) + 1) * 2 * (NUM_HASH_FUNCTIONS + NUM_CHECKSUMS)
    )
    return pa.record_batch(
        {"n_shingles": sizes, "digest": digests, "signature": signature}
    ).to_struct_array()


def _find_candidate_members(
    signatures: np.ndarray, min_agreement: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members of a small node that have a candidate match, and the first member of each one's component."""
    is_candidate = (signatures[:, None] == signatures).sum(
        axis=2, dtype=np.uint8
    ) >= min_agreement
    members = np.flatnonzero(is_candidate.sum(axis=1) > 1)
    return (
        members,
        min_reachable_nodes(len(signatures), *np.nonzero(is_candidate))[members],
    )


def _split_node(
    node: int, signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a random block of an oversized node.

    Returns member indices, their child node ids, and each member's number of common MinHash values.
    """
    is_common = signatures == np.sort(signatures, axis=0)[len(signatures) // 2]
    is_common &= is_common.mean(axis=0) > COMMON_TOKEN_FRACTION
    salts = mix64(
        np.arange(NUM_HASH_FUNCTIONS, dtype=np.uint64) * GOLDEN_RATIO_64
        + np.int64(node).view(np.uint64)
    )
    hash_order = np.argsort(salts)
    is_selective = ~is_common[:, hash_order]
    members, position = np.nonzero(
        is_selective & (is_selective.cumsum(axis=1) <= BRANCHING_FACTOR)
    )
    hash_idx = hash_order[position]
    return (
        members,
        mix64(salts[hash_idx] + signatures[members, hash_idx]).view(np.int64),
        is_common.sum(axis=1),
    )


def _count_modal_checksums(checksums: np.ndarray) -> np.ndarray:
    """Count, for each member of a block, the buckets in which it shares the block's most frequent checksum."""
    frequencies = (checksums[:, None] == checksums).sum(axis=1)
    return ((frequencies == frequencies.max(axis=0)) & (frequencies > 1)).sum(axis=1)


def _group_moves(batch: pa.RecordBatch, moves: np.ndarray) -> pa.RecordBatch:
    """Group moves (type, node, block, shared, row) by destination, with members sorted by ``shared`` descending.

    The signature is retained only for members that branch.
    """
    move, node, block, shared, row = moves[:, np.lexsort([-moves[3], *moves[:3]])]
    starts = np.flatnonzero(run_start_mask(move, node, block))
    signature = batch["signature"].take(pa.array(row, mask=move != _BRANCH))
    members = pa.record_batch(
        {"set_id": batch["set_id"].take(row), "shared": shared, "signature": signature}
    )
    member_lists = pa.ListArray.from_arrays(
        np.append(starts, len(row)), members.to_struct_array()
    )
    return pa.record_batch(
        {
            "move": move[starts],
            "node": node[starts],
            "block": block[starts],
            "members": member_lists,
        }
    )


def _visit_nodes(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_keys(batches, ["node", "block"]):
        nodes, blocks, is_oversized, set_id = columns_to_numpy(
            batch, "node", "block", "crowded", "set_id"
        )
        sketches = (
            binary_buffers(batch["signature"])[0]
            .view("<u2")
            .reshape(len(batch), NUM_HASH_FUNCTIONS + NUM_CHECKSUMS)
        )
        signatures, checksums = np.hsplit(sketches, [NUM_HASH_FUNCTIONS])
        moves = []
        for rows in run_slices(run_start_mask(nodes, blocks)):
            start = rows.start
            if is_oversized[start]:
                members, children, shared = _split_node(nodes[start], signatures[rows])
                dense = np.flatnonzero(shared >= min_agreement)
                shared += _count_modal_checksums(checksums[rows])
                moves.append(
                    np.broadcast_arrays(_BRANCH, children, 0, 0, start + members)
                )
                moves.append(
                    np.broadcast_arrays(
                        _DENSE,
                        nodes[start],
                        blocks[start],
                        shared[dense],
                        start + dense,
                    )
                )
            else:
                members, roots = _find_candidate_members(
                    signatures[rows], min_agreement
                )
                moves.append(
                    np.broadcast_arrays(
                        _COMPARE,
                        set_id[start + roots],
                        _UNSPLIT_BLOCK,
                        0,
                        start + members,
                    )
                )
        yield _group_moves(batch, np.hstack(moves))


def _cluster_by_jaccard(
    shingles: np.ndarray, sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    """Compare the concatenated sets pairwise and return the lowest index in each set's connected component."""
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_idx = expand_counts(sizes)[0][order[is_shared]]
    column = np.cumsum(is_first[is_shared]) - 1
    root = np.arange(len(sizes))
    width = max(CELLS_PER_MATMUL // len(sizes), 1)
    for start in range(0, len(sizes), SETS_PER_MATMUL):
        chunk = slice(start, start + SETS_PER_MATMUL)
        intersection = np.zeros((len(sizes[chunk]), len(sizes)))
        for cells in run_slices(run_start_mask(column // width)):
            incidence = np.zeros(
                (len(sizes), column[cells.stop - 1] % width + 1), np.float32
            )
            incidence[set_idx[cells], column[cells] % width] = 1
            intersection += incidence[chunk] @ incidence.T
        left, right = np.nonzero(
            100 * intersection
            >= min_percent * (sizes[chunk, None] + sizes - intersection)
        )
        root = min_reachable_nodes(len(sizes), root[start + left], root[right])[root]
    return root


def _verify_links(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sets ``linked`` to a lower set id, and each dense member with its ``differences`` from the anchor."""
    for batch in rebatch_by_keys(batches, ["anchor", "block"]):
        anchor, block, set_id = columns_to_numpy(batch, "anchor", "block", "set_id")
        data, offsets = binary_buffers(batch["shingles"])
        shingles, offsets = data.view("<i8"), offsets // 8
        size = np.diff(offsets)
        linked = set_id.copy()
        is_outlier = np.zeros(len(batch), bool)
        differences = [None] * len(batch)
        for rows in run_slices(run_start_mask(anchor, block)):
            bounds = offsets[rows.start : rows.stop + 1]
            roots = _cluster_by_jaccard(
                shingles[bounds[0] : bounds[-1]], size[rows], min_percent
            )
            linked[rows] = set_id[rows][roots]
            if block[rows.start] != _UNSPLIT_BLOCK:
                sets = [shingles[start:end] for start, end in pairwise(bounds)]
                anchor_idx = np.searchsorted(set_id[rows], anchor[rows.start])
                is_outlier[rows] = roots != roots[anchor_idx]
                differences[rows] = [
                    np.setxor1d(member, sets[anchor_idx], assume_unique=True)
                    for member in sets
                ]
        columns = {
            "anchor": anchor,
            "set_id": set_id,
            "linked": linked,
            "size": size,
            "stray": is_outlier,
        }
        results = pa.record_batch(
            columns | {"differences": pa.array(differences, pa.list_(pa.int64()))}
        )
        yield results.filter((linked != set_id) | (block != _UNSPLIT_BLOCK))


def _multi_member_nodes(parts: DataFrame, members: Column) -> DataFrame:
    """Materialize the ``size`` of each ``node`` that has more than one member."""
    return materialize(
        parts.groupBy("node").agg(F.sum(members).alias("size")).filter("size > 1")
    )


def _process_level(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Materialize one level's moves. Oversized nodes are hash-partitioned into blocks sized to fit ``node_limit``."""
    num_blocks = F.pow(
        2, F.ceil(F.log2(F.ceil(F.col("size") / config.node_limit)))
    ).cast("long")
    block = F.pmod(F.xxhash64("set_id"), num_blocks)
    is_oversized = F.col("size") > config.node_limit
    blocks = members.select(
        "node",
        block.alias("block"),
        is_oversized.alias("crowded"),
        "set_id",
        "signature",
    )
    blocks = blocks.repartition("node", "block").sortWithinPartitions(
        "node", "block", "set_id"
    )
    return materialize(
        blocks.mapInArrow(
            partial(_visit_nodes, min_agreement=config.min_agreement()), _MOVES_SCHEMA
        )
    )


def _build_trees(sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Build the trees level by level and return the moves of all nodes.

    A child is at most about two thirds the size of its parent, so the trees are shallow. Most sets are singletons in
    all their initial nodes, so signatures are joined in only after those nodes have been counted.
    """
    assignments = sets.select("set_id", F.explode(config.root_nodes()).alias("node"))
    collisions = bloom_filtered_join(
        assignments, _multi_member_nodes(assignments, F.lit(1)), ["node"]
    )
    levels = [
        _process_level(
            collisions.join(sets.select("set_id", "signature"), "set_id"), config
        )
    ]
    while not (children := levels[-1].filter(F.col("move") == _BRANCH)).isEmpty():
        with_sizes = children.join(
            _multi_member_nodes(children, F.size("members")), "node"
        )
        levels.append(
            _process_level(
                with_sizes.select("node", "size", F.inline("members")), config
            )
        )
    return union_all(levels)


def _comparisons(moves: DataFrame) -> DataFrame:
    """Return the (``anchor``, ``block``) groups of sets to verify. Nodes with the same anchor share one comparison.

    Each block of an oversized node's dense members also includes the most central members of the whole node.
    """
    groups = moves.filter(F.col("move") == _COMPARE).selectExpr(
        "node as anchor", "block", "members.set_id as ids"
    )
    dense = moves.filter(F.col("move") == _DENSE)
    if not dense.isEmpty():
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("shared"), "set_id")
        )
        ranked = dense.select(
            "node", F.inline(F.slice("members", 1, NUM_CENTRAL_MEMBERS))
        ).withColumn("rank", rank)
        central_members = (
            ranked.filter(F.col("rank") <= NUM_CENTRAL_MEMBERS)
            .groupBy("node")
            .agg(
                F.min_by("set_id", "rank").alias("anchor"),
                F.collect_list("set_id").alias("central"),
            )
        )
        joined = dense.join(materialize(central_members), "node")
        groups = groups.union(
            joined.select("anchor", "block", F.array_union("central", "members.set_id"))
        )
    return groups.select("anchor", "block", F.explode("ids").alias("set_id")).distinct()


def _compare_candidates(
    groups: DataFrame, shingle_sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    candidates = lookup_join(groups, shingle_sets, ROW_KEY, "inner", stored=True).drop(
        *ROW_KEY
    )
    candidates = candidates.repartition("anchor", "block").sortWithinPartitions(
        "anchor", "block", "set_id"
    )
    return candidates.mapInArrow(
        partial(_verify_links, min_percent=config.min_percent), _COMPARISON_SCHEMA
    )


def _find_similarity_edges(
    docs: DataFrame, sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    row_keys = sets.select("set_id", "first.*")
    groups = materialize(
        _comparisons(_build_trees(sets, config)).join(row_keys, "set_id")
    )
    texts = bloom_filtered_join(
        keyed_texts(docs), groups, ROW_KEY, "left_semi"
    ).dropDuplicates(ROW_KEY)
    shingles = text_udf(
        partial(_serialize_shingle_sets, width=config.shingle_words), "binary"
    )
    shingle_sets = materialize(texts.select(*ROW_KEY, shingles.alias("shingles")))
    results = materialize(_compare_candidates(groups, shingle_sets, config))
    if not results.filter("stray").isEmpty():
        tiles = assign_outlier_tiles(
            results.filter("differences is not null"),
            config.min_percent,
            config.node_limit,
        )
        tiles = tiles.select(
            F.col("tile").alias("anchor"),
            F.lit(_UNSPLIT_BLOCK).alias("block"),
            "set_id",
        )
        results = results.union(
            _compare_candidates(
                materialize(tiles.join(row_keys, "set_id")), shingle_sets, config
            )
        )
    return results.filter("linked != set_id").selectExpr("set_id as a", "linked as b")


def _assign_representatives(docs: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return each row's id, key, shingle count and representative (``leader``), the lowest row key in its cluster."""
    sketch = text_udf(
        partial(_compute_sketches, width=config.shingle_words),
        "n_shingles long, digest binary, signature binary",
    )
    rows = repartition_small_input(docs).select(
        "doc_id", *row_key_columns(), sketch.alias("sketch")
    )
    rows = materialize(rows.select("doc_id", *ROW_KEY, "sketch.*"))
    sets = (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(*ROW_KEY)).alias("first"),
            F.first("signature").alias("signature"),
            F.count("*").alias("copies"),
        )
    )
    sets = materialize(sets.withColumn("set_id", F.monotonically_increasing_id()))

    components = connected_components(
        _find_similarity_edges(docs, sets, config)
    ).withColumnRenamed("node", "set_id")
    clustered = sets.join(components, "set_id", "left").filter(
        "copies > 1 or component is not null"
    )
    clustered = clustered.select(
        "digest", "first", F.coalesce("component", "set_id").alias("component")
    )
    # Materialize the representatives so that AQE can split a skewed cluster in both of these joins.
    representatives = materialize(
        clustered.groupBy("component").agg(F.min("first").alias("leader"))
    )
    joined = rows.join(
        clustered.join(representatives, "component").select("digest", "leader"),
        "digest",
        "left",
    )
    return joined.select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        F.coalesce("leader", F.struct(*ROW_KEY)).alias("leader"),
    )


def cluster_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width forms one
    shingle. A text that is null or has no words has no shingles and matches nothing. Every match is verified on the
    full sets of 64-bit shingle hashes, and the similarity threshold is inclusive.

    Each input row produces one output row, based on its own text even if its id is not unique; duplicate rows produce
    duplicate results. Null ids sort last, and ``kept`` is true when the id equals ``component_id`` (null-safe). Other
    columns are ignored, and empty input returns no rows.
    """
    with working_steps(docs.sparkSession) as checkpoint:
        min_id = F.nullif(F.col("leader.id_key"), F.lit(NULL_ID))
        has_min_id = F.col("id_key") == F.col("leader.id_key")
        rows = _assign_representatives(docs, config)
        return checkpoint(
            rows.select(
                "doc_id",
                "n_shingles",
                min_id.alias("component_id"),
                has_min_id.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id per cluster (see ``cluster_near_duplicates``), columns unchanged.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    with working_steps(docs.sparkSession) as checkpoint:
        duplicate_keys = checkpoint(
            _assign_representatives(docs, config)
            .filter(F.col("leader") != F.struct(*ROW_KEY))
            .select(*ROW_KEY)
            .distinct()
        )
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    representatives = join_by_row_key(keyed_rows(docs), duplicate_keys, "left_anti")
    return (
        representatives.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )
