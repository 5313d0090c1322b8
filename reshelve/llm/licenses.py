"""Detect license text in documents."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reshelve.llm.arrays import segment_sums
from reshelve.llm.frames import text_udf, with_struct_fields
from reshelve.llm.license_templates import BASE_PHRASES, NOTICES, Template
from reshelve.llm.texts import Texts, Words, byte_class
from reshelve.llm.token_automata import Matcher, compile_template
from reshelve.operators.tuning import repartition_small_input

SEPARATORS = byte_class(
    bytes(value for value in range(0x80) if not chr(value).isalnum())
)

_MATCH = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "template": pa.string(),
    }
)
_FINDINGS_SCHEMA = (
    "n_words long, matches array<struct<start:long,end:long,label:string,template:string>>, "
    "labels array<string>, coverage double"
)


def _find_matches(
    texts: Texts, words: Words, matcher: Matcher, anchor_hashes: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, start word, end word) per match. Anchors are located by hash, then extended by the automata."""
    positions = np.flatnonzero(
        words.hashes[: max(len(words.hashes) - len(anchor_hashes) + 1, 0)]
        == anchor_hashes[0]
    )
    for offset in range(1, len(anchor_hashes)):
        positions = positions[words.hashes[positions + offset] == anchor_hashes[offset]]

    def iter_words(indices: range) -> Iterator[bytes]:
        return (texts.raw[words.starts[index] : words.ends[index]] for index in indices)

    for start, text_index in zip(
        positions.tolist(),
        (np.searchsorted(words.offsets, positions, "right") - 1).tolist(),
    ):
        end, (text_start, text_end) = (
            start + len(anchor_hashes),
            words.offsets[text_index : text_index + 2],
        )
        if end <= text_end and tuple(iter_words(range(start, end))) == matcher.anchor:
            prefix_length = matcher.backward.longest_match(
                iter_words(range(start - 1, text_start - 1, -1))
            )
            suffix_length = matcher.forward.longest_match(
                iter_words(range(end, text_end))
            )
            if prefix_length is not None and suffix_length is not None:
                yield text_index, start - prefix_length, end + suffix_length


def _scan_texts(
    values: pa.Array, compiled: Sequence[tuple[Template, Matcher, np.ndarray]]
) -> pa.Array:
    texts = Texts(values, lower_case=True)
    words = texts.words(SEPARATORS)
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    covered = np.zeros(len(words.hashes), bool)
    for template, matcher, anchor_hashes in compiled:
        for text_index, start, end in _find_matches(
            texts, words, matcher, anchor_hashes
        ):
            covered[start:end] = True
            text_start = words.offsets[text_index]
            matches[text_index].append(
                (start - text_start, end - text_start, template.label, template.name)
            )
    findings = {
        "n_words": words.counts,
        "matches": pa.array([sorted(spans) for spans in matches], pa.list_(_MATCH)),
        "labels": pa.array(
            [sorted({label for _, _, label, _ in spans}) for spans in matches],
            pa.list_(pa.string()),
        ),
        "coverage": segment_sums(covered, words.offsets) / np.maximum(words.counts, 1),
    }
    return pa.record_batch(findings).to_struct_array()


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = (*BASE_PHRASES, *NOTICES)
) -> DataFrame:
    """Scan each full ``text``, adding ``n_words``, ``matches``, sorted ``labels`` and the fraction of words matched.

    A template matches when all its required words appear in order, separated only by its optional and wildcard regions.
    Each match is the longest such word range [``start``, ``end``), and matches may overlap. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A to Z lowercased.

    Rows are scanned independently with no shuffle, so duplicate rows and null ids pass through, and empty input returns
    no rows. A null or empty text has no matches and a ``coverage`` of 0. Columns with the same names as the added ones
    are overwritten.
    """
    compiled = []
    for template in templates:
        matcher = compile_template(template.markup)
        compiled.append(
            (
                template,
                matcher,
                Texts(pa.array(matcher.anchor)).words(SEPARATORS).hashes,
            )
        )
    return with_struct_fields(
        repartition_small_input(docs),
        text_udf(partial(_scan_texts, compiled=compiled), _FINDINGS_SCHEMA),
    )
