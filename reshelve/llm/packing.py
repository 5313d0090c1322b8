"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

import zlib
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reshelve.llm.arrays import counts_to_offsets
from reshelve.llm.bin_completion import PackingPlan, plan_bins
from reshelve.llm.frames import working_steps
from reshelve.llm.tokens import token_udf
from reshelve.operators.tuning import repartition_small_input

_PIECES_SCHEMA = "array<struct<start:long,length:long,ids_crc32:long,ids:binary>>"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def _split_documents(
    documents: list[np.ndarray], capacity: int, end_id: int, keep_ids: bool
) -> pa.Array:
    starts, pieces, counts = [], [], []
    for ids in documents:
        data, size = ids.tobytes() + end_id.to_bytes(4, "little"), len(ids) + 1
        boundaries = [0, *range(size % capacity or capacity, size + 1, capacity)]
        starts += boundaries[:-1]
        pieces += [data[4 * start : 4 * end] for start, end in pairwise(boundaries)]
        counts.append(len(boundaries) - 1)
    fields = {
        "start": pa.array(starts),
        "length": pa.array([len(piece) // 4 for piece in pieces]),
        "ids_crc32": pa.array([zlib.crc32(piece) for piece in pieces]),
        "ids": pa.array(pieces) if keep_ids else pa.nulls(len(pieces), pa.binary()),
    }
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts), pa.record_batch(fields).to_struct_array()
    )


def _build_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build one row per packing pattern and piece length, with its rank range and the position of its first piece."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Each length is sharded to avoid skew, as one may be very common."""
    num_shards = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece_key = ["doc_id", "piece", "ids_crc32", "start"]
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*piece_key), F.lit(num_shards))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("before"))
    )
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy(*piece_key))
        - 1
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", F.col("before") + rank_in_shard
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    keep_ids: bool = True,
    max_patterns: int = 5_000,
) -> DataFrame:
    """Pack all document tokens into as few sequences of ``capacity`` tokens as the search can find.

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than ``capacity`` are split into
    full-length pieces, except that the first may be shorter. The output has one row per piece: ``doc_id``, ``piece``,
    its ``start`` in the document, ``length``, ``ids_crc32``, ``sequence_id``, its ``offset`` in the sequence and, if
    ``keep_ids`` is set, its ``ids`` as little-endian unsigned 32-bit integers.

    Packing is global across the corpus. Only the length histogram, at most ``capacity`` rows, is collected to the
    driver. Bin completion tries up to ``max_patterns`` packing patterns on it. The resulting plan, whose size is
    bounded by those two parameters, is broadcast to assign pieces to sequences.

    A null or empty text is encoded as just ``end_id``. Every row is treated as a document, including duplicate rows and
    rows with null or non-unique ids. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = docs.sparkSession
    pieces_col = token_udf(
        spark,
        partial(_split_documents, capacity=capacity, end_id=end_id, keep_ids=keep_ids),
        _PIECES_SCHEMA,
        tokenizer_path,
    )
    pieces = repartition_small_input(docs).select(
        "doc_id", F.posexplode_outer(pieces_col).alias("piece", "cut")
    )
    with working_steps(spark) as checkpoint:
        # Use zstd: half the bytes of a token id are zero, which Snappy compresses poorly.
        pieces = checkpoint(
            pieces.select("doc_id", "piece", "cut.*"), compression="zstd"
        )

    histogram = dict(pieces.groupBy("length").count().collect())
    plan = plan_bins(
        [histogram.get(length, 0) for length in range(capacity + 1)], max_patterns
    )
    with_slots = _rank_within_length(pieces).join(
        F.broadcast(_build_slots(spark, plan)), "length"
    )
    return with_slots.filter("rank >= first_rank and rank < end_rank").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
        *(["ids"] if keep_ids else []),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed with ``keep_ids`` into one row per sequence, with its ``ids`` and piece ``offsets``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
