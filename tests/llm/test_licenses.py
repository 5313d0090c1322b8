import random
import re

import pytest

from reshelve.llm.license_templates import Template
from reshelve.llm.licenses import scan_licenses
from reshelve.llm.queries import license_findings
from reshelve.llm.token_automata import compile_template
from tests.llm.corpus import frame, sorted_tuples
from tests.support import collect_rows, collect_sorted_tuples

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# The copyright holder and the name of the work are fictional.
MIT_LICENSE_TEXT = """Copyright (c) 2020 The Example Authors. Permission is hereby granted, free of charge, to any person
obtaining a copy of this recipe (the "Recipe"), to deal in the Recipe without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"""


def brute_force(doc_id, text):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos, token in enumerate(tokens)
        if phrase.startswith(token)
        and tokens[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_findings_match_brute_force(spark, sample_rows, tmp_path):
    rows = sample_rows + [
        (500, "CC-BY-NC cc_by_nc cc by ncx cc by nc…; UNDER\nthe (MIT) license"),
        (501, "under the"),
    ]
    rows += [(502, "mit license cc by"), (503, "nc Apache License, Version 2.0")]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_tuples(license_findings(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == sorted_tuples(
        brute_force(*row) for row in rows
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and bool(
            labels
        ) == (0 < score <= 1)


def test_templates_allow_variable_regions_but_require_mandatory_text(spark):
    texts = [
        MIT_LICENSE_TEXT,
        "Hello. " + MIT_LICENSE_TEXT[MIT_LICENSE_TEXT.index("Permission") :].upper(),
        MIT_LICENSE_TEXT.replace("free of charge", "for a fee"),
        MIT_LICENSE_TEXT.replace("in the Recipe", "in the very long named Recipe"),
        "under the GNU General Public Licence, version 3 or under the terms of the GNU Lesser General Public License 3",
    ]
    actual = collect_sorted_tuples(
        scan_licenses(frame(spark, enumerate(texts))), "doc_id", "labels", "coverage"
    )
    assert [labels for _, labels, _ in actual] == [["mit"], ["mit"], [], [], ["gpl-3"]]
    assert actual[0][2] == 1 > actual[1][2] > 0.9


def test_automata_match_equivalent_regexes(spark):
    patterns = {
        "[a [b]] c <gap:2> a b [c] a|b": "(ab?)?c.{1,2}abc?[ab]",
        "a|c [<gap:3> b] c c [[a] [b b]] c": "[ac](.{1,3}b)?cca?(bb)?c",
    }
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(1500)]
    docs_df = frame(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    for row in collect_rows(
        scan_licenses(
            docs_df, [Template(markup, markup, markup) for markup in patterns]
        )
    ):
        text = texts[row["doc_id"]]
        assert row["labels"] == sorted(
            markup for markup, pattern in patterns.items() if re.search(pattern, text)
        )
        assert all(
            re.fullmatch(patterns[m["label"]], text[m["start"] : m["end"]])
            for m in row["matches"]
        )


@pytest.mark.parametrize("markup", ["a [b", "a b]", "[a] <b:2>", "a <b>", ""])
def test_rejects_invalid_template_markup(markup):
    with pytest.raises(ValueError, match="template"):
        compile_template(markup)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(frame(spark, []))) == []
