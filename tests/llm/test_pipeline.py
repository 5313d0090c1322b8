import struct

import corpus_pipeline
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    perturb_text,
    frame,
    sorted_tuples,
    edge_case_rows,
    generate_text,
    token_ids,
    words,
)
from tests.support import collect_rows, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 15)


def write_corpus(spark, data_dir, rows, labels=()):
    documents = [
        (doc_id, text, None, "test", text and len(text) or None)
        for doc_id, text in rows
    ]
    frame(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_packs_clean_documents_intact(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 80)) for n in range(20)]
    low_quality_rows = [(100 + n, "### ".join(words(-n, 80))) for n in range(1, 21)]
    passage = f"[{generate_text('passage', 40)}]"
    overlapping_rows = [
        (200, perturb_text(clean_rows[0][1], 1, 1)),
        (201, f"{generate_text(201, 70)} {QUESTION}"),
    ]
    overlapping_rows += [
        (n, f"{generate_text(n, 60)} {n}{passage}{n % 10}") for n in (202, 203)
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in clean_rows[5:] + low_quality_rows[5:]
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + overlapping_rows + edge_case_rows(),
        labels,
    )

    retained_rows = {
        *clean_rows,
        *((n, f"{generate_text(n, 60)} {n}{n % 10}") for n in (202, 203)),
    }
    retained_rows |= {
        (doc_id, text)
        for doc_id, text in edge_case_rows()
        if len((text or "").split()) >= 50
    }
    expected = []
    for doc_id, text in retained_rows:
        ids = [*token_ids(text), 2]
        chunks = [ids[max(end - 1024, 0) : end] for end in range(len(ids), 0, -1024)]
        expected += [
            (doc_id, struct.pack(f"<{len(chunk)}I", *chunk)) for chunk in chunks
        ]
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids"
    ) == sorted_tuples(expected)


def test_substring_deduplication_updates_n_chars_and_preserves_other_rows(
    spark, tmp_path
):
    passage = f"[{generate_text('passage', 40)}]"
    rows = [(1, f"é{passage}", "en", "a", 0), (2, passage, "en", "a", 0)]
    rows += [(3, None, None, None, None), (4, "", "", "", 7)]
    deduplicated_df = corpus_pipeline.cut_repeated_strings(
        spark, frame(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path)
    )
    assert deduplicated_df.dtypes == frame(spark, rows, DOCUMENTS_SCHEMA).dtypes
    assert collect_sorted_tuples(deduplicated_df) == [
        (*row, *CLASHING_COLUMNS) for row in [(1, "é", "en", "a", 1), *rows[2:]]
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])))
        == []
    )
