import random
from collections import defaultdict

import numpy as np

from reshelve.llm import stretches
from reshelve.llm.alignments import Repeats, find_common_runs, find_similar_segments
from reshelve.llm.frames import keyed_texts
from reshelve.llm.passages import (
    PassageRules,
    compact_windows,
    matching_parts,
    remove_repeated_passages,
)
from reshelve.llm.shingle_counts import (
    PARTIAL_COUNTS_SCHEMA,
    prepend_counts,
    build_partial_counts,
)
from reshelve.storage.scratch import materialize
from tests.llm.corpus import frame, edge_case_rows, generate_text, words
from tests.support import collect_rows


def word_ngrams(text, n=50):
    tokens = (text or "").encode().lower().split()
    return {b" ".join(tokens[pos : pos + n]) for pos in range(len(tokens) - n + 1)}


def test_each_long_subsequence_has_one_window_centred_on_its_min_hash():
    hashes = np.random.default_rng(1).integers(1, 40, size=120).astype(
        np.uint64
    ) << np.uint64(32)
    segments = [(0, 70), (70, 75), (75, 120)]
    window_starts, centres, window_ends = compact_windows(
        hashes, *np.array(segments).T, width=8
    )
    for segment_start, segment_end in segments:
        for start, end in (
            (a, b)
            for a in range(segment_start, segment_end)
            for b in range(a + 8, segment_end + 1)
        ):
            matching_centres = centres[
                (window_starts <= start)
                & (start <= centres)
                & (centres < end)
                & (end <= window_ends)
            ]
            assert hashes[matching_centres].tolist() == [hashes[start:end].min()]


def test_verification_trims_splits_and_rejects_candidates():
    rules, shared = PassageRules(), list(range(100))
    assert list(matching_parts([-1, *shared, -2], [*shared, -3], rules)) == [
        (range(1, 101), range(100))
    ]
    with_insertion = [*shared[:50], *range(200, 260), *shared[50:]]
    assert {
        left_span for left_span, _ in matching_parts(with_insertion, shared, rules)
    } == {range(50), range(110, 160)}
    assert {
        right_span for _, right_span in matching_parts(shared, with_insertion, rules)
    } == {range(50), range(110, 160)}
    assert (
        list(
            matching_parts(
                [-token if token % 7 == 3 else token for token in shared], shared, rules
            )
        )
        == []
    )


def test_deduplicates_exact_50_word_passages_keeping_first_occurrence(
    spark, sample_rows
):
    result = collect_rows(remove_repeated_passages(frame(spark, sample_rows)))
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in sample_rows:
        for ngram in word_ngrams(text) | word_ngrams(text, 12):
            doc_ids_by_ngram[ngram].add(doc_id)
    assert (
        len(result) == len(sample_rows)
        and sum(bool(row["removed_spans"]) for row in result) > 5
    )
    for row in result:
        shared_ngrams = {
            ngram
            for ngram in word_ngrams(row["text"])
            if len(doc_ids_by_ngram[ngram]) > 1
        }
        assert not {
            ngram
            for ngram in shared_ngrams
            if min(doc_ids_by_ngram[ngram]) < row["doc_id"]
        } & word_ngrams(row["kept_text"])
        assert row["repeated_spans"] or not shared_ngrams
        phrase_doc_ids = [
            doc_ids_by_ngram[ngram]
            for ngram in word_ngrams(row["text"], 12)
            if len(doc_ids_by_ngram[ngram]) > 1
        ]
        if all(min(ids) == row["doc_id"] for ids in phrase_doc_ids):
            assert row["kept_text"] == (row["text"] or "")
    assert all(
        row["repeated_spans"] == []
        for row in result
        if (row["doc_id"], row["text"]) in edge_case_rows()
    )


def test_removes_near_duplicate_and_frequent_passages_at_exact_boundaries(spark):
    def make_row(n, passage):
        return (
            n,
            f"{generate_text(('before', n), 20)} <{n} {' '.join(passage)} {n}> {generate_text(('after', n), 20)}",
        )

    def replace_one_word(passage):
        return [*passage[:30], "changed", *passage[31:]]

    rows = [make_row(n, words("common", 50)) for n in range(300)]
    rows += [make_row(1000 + n, words(("pair", n), 64)) for n in range(100)]
    rows += [
        make_row(2000 + n, replace_one_word(words(("pair", n), 64))) for n in range(100)
    ]
    rows += [make_row(3000 + n, words("too short", 49)) for n in range(5)]
    rows += [(4000 + n, "ha " * 5000) for n in range(2)]
    result = {
        row["doc_id"]: row
        for row in collect_rows(remove_repeated_passages(frame(spark, rows)))
    }
    assert all(result[n]["kept_text"] == make_row(n, [])[1] for n in range(1, 300))
    assert sum(bool(result[2000 + n]["removed_spans"]) for n in range(100)) >= 95
    assert not any(
        result[n]["removed_spans"]
        for n in (0, *range(1000, 1100), *range(3000, 3005), 4000)
    )
    assert result[0]["repeated_spans"] and result[4001]["kept_text"].strip() == ""


def test_removes_duplicate_passages_built_from_lines_in_earlier_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(stretches, "BLOCK_HOLDERS", 3)
    lines = [words(("line", n), 16) for n in range(8)]
    line_pairs = [[*first, *second] for first in lines for second in lines]
    passages = [sum(random.Random(n).sample(lines, 5), []) for n in range(20)]
    near_duplicates = [
        [*passage[:40], f"changed{n}", *passage[41:]]
        for n, passage in enumerate(passages[10:])
    ]
    bodies = [*line_pairs, *passages, *passages[:10], *near_duplicates]
    rows = [
        (
            n,
            f"{generate_text(n, 20)} <{n} {' '.join(body)} {n}> {generate_text(-n - 1, 20)}",
        )
        for n, body in enumerate(bodies)
    ]
    result = {
        row["doc_id"]: row
        for row in collect_rows(remove_repeated_passages(frame(spark, rows)))
    }
    assert not any(result[n]["repeated_spans"] for n in range(64))
    assert (
        all(result[n]["repeated_spans"] for n in range(64, 104))
        and not result[64]["removed_spans"]
    )
    assert [
        n for n in range(84, 104) if f"<{n}  {n}>" not in result[n]["kept_text"]
    ] == []


def test_probes_frequent_line_only_if_it_could_form_a_match():
    def get_probed_frequencies(frequencies):
        return {
            frequencies[pos]
            for pos in stretches.select_probe_tokens(
                np.arange(80), frequencies, frequencies > 0, PassageRules()
            )
        }

    assert get_probed_frequencies(np.repeat([1, 1_000_000, 1], [10, 30, 40])) == set()
    assert get_probed_frequencies(
        np.repeat([1, 1_000_000, 2, 1], [10, 30, 30, 10])
    ) == {2}
    assert get_probed_frequencies(np.full(80, 1_000_000)) == {1_000_000}


def test_high_recall_at_minimum_length_and_similarity(spark):
    originals = [words(("shortest", n), 50) for n in range(2000)]
    near_duplicates = [
        [*passage[:25], "changed", *passage[26:]] for passage in originals
    ]
    result = collect_rows(
        remove_repeated_passages(
            frame(spark, enumerate(map(" ".join, originals + near_duplicates)))
        )
    )
    emptied_ids = [row["doc_id"] for row in result if row["kept_text"] == ""]
    assert min(emptied_ids) >= 2000 and len(emptied_ids) >= 1990


def test_avoids_pairwise_verification_below_similarity_threshold(spark):
    def fill_form(n):
        slot_values = {
            pos: f"slot{pos}-{(n + n // 60 * (pos // 15)) % 60}"
            for pos in range(7, 150, 15)
        }
        return [
            slot_values.get(pos, word) for pos, word in enumerate(words("form", 150))
        ]

    def count_and_verify(left, right):
        call_count.add(1)
        return matching_parts(left, right, rules)

    rules = PassageRules()
    call_count = spark.sparkContext.accumulator(0)
    # Synthetic forms. Each slot value appears in two forms, so every shingle is shared but no two forms match.
    forms = [fill_form(n) for n in range(120)]
    forms += [[*forms[119][:70], "changed", *forms[119][71:]]]
    forms += [
        [
            word if pos % 35 != n % 35 else f"edit{n}"
            for pos, word in enumerate(words("f", 300))
        ]
        for n in range(70)
    ]
    docs_df = frame(spark, enumerate(map(" ".join, forms)))
    mark_expr = f"explode(array({stretches.SHARED}, {stretches.LATER})) as mark"
    marked_df = keyed_texts(docs_df).selectExpr(
        "id_key", "text_key", "0L as start", "bigint(length(text)) as end", mark_expr
    )
    result = collect_rows(
        stretches.find_near_repeats(
            materialize(stretches.extract_segments(docs_df, marked_df, rules)),
            rules,
            count_and_verify,
        )
    )
    shingles = [
        [tuple(form[pos : pos + 5]) for pos in range(len(form) - 4)] for form in forms
    ]
    duplicate_ids = {
        n
        for n, current in enumerate(shingles)
        if any(any(matching_parts(current, earlier, rules)) for earlier in shingles[:n])
    }
    assert {row["id_key"] for row in result if row["removed"]} == duplicate_ids and min(
        duplicate_ids
    ) == 120
    assert call_count.value < len(forms)


def test_batch_verification_matches_pairwise_verification():
    def make_variant(base_tokens):
        tokens = list(base_tokens)
        for _ in range(rng.randint(0, 8)):
            pos = rng.randrange(len(tokens))
            start = rng.randrange(len(base_tokens))
            repeated_tokens = base_tokens[start : start + rng.randint(0, 20)]
            new_tokens = rng.choices(range(1000, 1020), k=5)
            tokens[pos : pos + rng.randint(0, 6)] = rng.choice(
                [repeated_tokens, new_tokens]
            )
        return tokens

    rng = random.Random(1)
    rules = PassageRules(min_words=14)
    for _ in range(200):
        base_tokens = rng.choices(range(rng.choice([10, 100, 1000])), k=80)
        query, *candidates = (make_variant(base_tokens) for _ in range(7))
        candidate_ids = np.repeat(np.arange(6), list(map(len, candidates)))
        candidate_tokens = np.concatenate(candidates)
        repeats = Repeats.of(np.array(query)), Repeats.of(
            candidate_tokens + 10_000 * candidate_ids
        )
        runs = find_common_runs(
            *np.nonzero(np.array(query)[:, None] == candidate_tokens),
            candidate_ids,
            *repeats,
        )
        segments = find_similar_segments(
            runs,
            *repeats,
            np.searchsorted(candidate_ids, range(6)),
            np.ones(len(query), bool),
            rules,
        )
        assert sorted(segments.T.tolist()) == sorted(
            [
                n,
                query_span.start,
                query_span.stop,
                candidate_span.start,
                candidate_span.stop,
            ]
            for n, candidate in enumerate(candidates)
            for query_span, candidate_span in matching_parts(query, candidate, rules)
        )


def test_batches_receive_global_counts_for_requested_shared_shingles(spark):
    rng = np.random.default_rng(2)
    shingles = rng.choice(rng.integers(-(2**63), 2**63, 300), (5, 100))
    group_ids = rng.integers(99, size=(5, 100), dtype=np.int32)
    is_present, is_requested = rng.random((2, 5, 100)) < 0.7
    batches = [
        build_partial_counts(batch_id, 7, *columns)
        for batch_id, columns in enumerate(
            zip(shingles, group_ids, is_present, is_requested)
        )
    ]
    partial_counts_df = spark.createDataFrame(
        [row for batch in batches for row in batch.to_pylist()], PARTIAL_COUNTS_SCHEMA
    )
    result = prepend_counts(spark.range(0).toDF("lot"), partial_counts_df).collect()
    groups_by_shingle = {
        shingle: group_ids[is_present & (shingles == shingle)]
        for shingle in shingles.ravel().tolist()
    }
    assert {
        (batch_id, *entry) for batch_id, *arrays in result for entry in zip(*arrays)
    } == {
        (
            batch_id,
            shingle,
            len(groups_by_shingle[shingle]),
            groups_by_shingle[shingle].min(),
        )
        for batch_id in range(5)
        for shingle in shingles[batch_id, is_requested[batch_id]].tolist()
        if len(groups_by_shingle[shingle]) > 1
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(frame(spark, []))) == []
