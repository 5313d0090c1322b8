import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import ceil

import pyarrow as pa
import pytest

from reshelve.llm.bin_completion import (
    best_fit_decreasing,
    count_bins,
    bin_count_lower_bound,
    is_dominated,
    plan_bins,
)
from reshelve.llm.packing import assemble_sequences, pack_documents
from reshelve.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_totals,
)
from reshelve.llm.tokens import Encoder
from tests.llm.corpus import frame, sorted_tuples, token_ids, tokenizer
from tests.support import collect_rows, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"  \n\n\t\r'.,!|<>aZ7é語🙂\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def histogram(lengths, capacity):
    return [Counter(lengths)[length] for length in range(capacity + 1)]


def optimal_bin_count(lengths, capacity):
    @cache
    def min_bins(remaining, free_space):
        options = [
            (length, remaining[:i] + remaining[i + 1 :])
            for i, length in enumerate(remaining)
        ]
        costs = (
            (
                min_bins(rest, free_space - n)
                if n <= free_space
                else 1 + min_bins(rest, capacity - n)
            )
            for n, rest in options
        )
        return min(costs, default=0)

    return min_bins(tuple(sorted(lengths)), 0)


def naive_best_fit(lengths, capacity):
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if space < capacity:
            free_spaces.remove(space)
        free_spaces.append(space - length)
    return sorted(free_spaces)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer_ids(name):
    rng = random.Random(1)
    encoder = Encoder(tokenizer(name).to_str())
    for _ in range(2):
        texts = [
            None,
            *(
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
                for _ in range(4000)
            ),
        ]
        expected = tokenizer(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        actual = encoder.encode(pa.array(texts).cast(pa.binary()))
        assert [ids.tolist() for ids in actual] == [
            encoding.ids for encoding in expected
        ]


def test_plan_bins_is_optimal_on_small_inputs_and_can_beat_best_fit():
    rng, improved_count = random.Random(2), 0
    for _ in range(400):
        lengths = [
            rng.randint(rng.choice([1, 5]), rng.choice([12, 24]))
            for _ in range(rng.randint(0, 9))
        ]
        counts = histogram(lengths, 24)
        plan = plan_bins(counts, max_fillings=100_000)
        assert sorted(
            length for filling, repeats in plan for length in filling * repeats
        ) == sorted(lengths)
        assert all(sum(filling) <= 24 for filling, _ in plan)
        assert (
            bin_count_lower_bound(counts)
            <= count_bins(plan)
            == optimal_bin_count(lengths, 24)
        )
        improved_count += count_bins(plan) < count_bins(best_fit_decreasing(counts))
    assert improved_count


def test_histogram_best_fit_matches_naive_best_fit():
    lengths = random.Random(3).choices(range(1, 51), k=1500)
    free_spaces = [
        50 - sum(filling)
        for filling, repeats in best_fit_decreasing(histogram(lengths, 50))
        for _ in range(repeats)
    ]
    assert sorted(free_spaces) == naive_best_fit(lengths, 50)


def test_plan_bins_beats_best_fit_at_scale_and_falls_back_without_search_budget():
    counts = [count * 10**9 for count in histogram([5, 5, 4, 4, 3, 3, 3, 3], 10)]
    assert (
        count_bins(plan_bins(counts, max_fillings=100))
        == 3 * 10**9
        < count_bins(best_fit_decreasing(counts))
    )
    assert plan_bins(counts, max_fillings=0) == best_fit_decreasing(counts)


def test_filling_is_dominated_when_one_item_can_replace_two():
    assert is_dominated((3, 2), 0, histogram([5, 3, 2], 10))
    assert not is_dominated((3, 2), 0, histogram([6, 3, 2], 10))


def test_packs_each_token_once_without_gaps_in_near_optimal_sequence_count(
    spark, sample_rows
):
    pieces_df = pack_documents(frame(spark, sample_rows)).cache()
    expected = []
    for doc_id, text in sample_rows:
        ids = [*token_ids(text), 2]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -1024))):
            chunk = ids[max(end - 1024, 0) : end]
            data = struct.pack(f"<{len(chunk)}I", *chunk)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(data),
                    data,
                )
            )
    assert collect_sorted_tuples(
        pieces_df, "doc_id", "piece", "start", "length", "ids_crc32", "ids"
    ) == sorted_tuples(expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in collect_sorted_tuples(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        assert 4 * offset == len(sequences[sequence_id]) <= 4096 - len(ids)
        sequences[sequence_id] += ids
    assert (
        dict(collect_sorted_tuples(assemble_sequences(pieces_df), "sequence_id", "ids"))
        == sequences
    )
    assert len(sequences) <= min(
        len(naive_best_fit([row[3] for row in expected], 1024)), len(expected)
    )
    assert (
        len(sequences)
        <= bin_count_lower_bound(histogram([row[3] for row in expected], 1024)) + 1
    )


def test_length_histogram_gives_exact_totals_quantiles_and_truncation_counts(
    spark, sample_rows
):
    lengths = sorted(len(token_ids(text)) for _, text in sample_rows)
    histogram_df = length_histogram(frame(spark, sample_rows)).cache()
    assert collect_sorted_tuples(histogram_df) == [
        (
            length,
            count,
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length, count in Counter(lengths).items()
    ]
    limits = [0, 1, 512, 8192, lengths[-1], 10**9]
    assert collect_sorted_tuples(truncation_totals(histogram_df, limits)) == [
        (limit, sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
        for limit in limits
    ]
    assert collect_sorted_tuples(length_quantiles(histogram_df, [0, 0.5, 0.99, 1])) == [
        (probability, lengths[max(ceil(probability * len(lengths)) - 1, 0)])
        for probability in (0, 0.5, 0.99, 1)
    ]


def test_packing_and_histogram_return_no_rows_for_empty_input(spark):
    assert (
        collect_rows(pack_documents(frame(spark, [])))
        == collect_rows(length_histogram(frame(spark, [])))
        == []
    )
