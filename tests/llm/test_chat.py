"""Tests for chat formatting and parsing. All conversation turns are synthetic."""

import hashlib
import random
from itertools import groupby

from reshelve.llm.chat import audit_chats, format_chats, parse_chat
from tests.llm.corpus import frame, sorted_tuples
from tests.support import evaluate, get_query_plan, collect_rows, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DELIMITER_CONFLICTS = [
    *"\\#/\n🙂",
    "\\\\",
    "### ",
    "### Assistant: ",
    "</turn>",
    "<\\/turn>",
    "</turn>\n",
    ": ",
    "ok",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_only_delimiter_conflicts(spark):
    texts = [r"C:\temp #1", r"a\\b", "bye</turn>", r"\### Assistant: </turn> ok"]
    turns = [
        (1, n, "assistant" if n % 2 else "user", text) for n, text in enumerate(texts)
    ]
    (chat,) = collect_rows(format_chats(frame(spark, turns, TURNS_SCHEMA)))
    assert chat["formatted"].splitlines() == [
        r"### User: C:\temp #1</turn>",
        r"### Assistant: a\\\\b</turn>",
        r"### User: bye<\/turn></turn>",
        r"### Assistant: \\##\# Assistant: <\/turn> ok</turn>",
    ]
    loss_texts = [
        chat["formatted"][span["start"] : span["end"]] for span in chat["loss_spans"]
    ]
    assert loss_texts == [r"a\\\\b", r"\\##\# Assistant: <\/turn> ok"]
    assert (chat["n_turns"], chat["n_escaped"], chat["round_trip"]) == (4, 3, True)


def test_random_conversations_round_trip_through_text_and_loss_mask(spark):
    rng = random.Random(1)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "User",
        "~x",
        "a: ### b</turn>",
    ]
    turns = [
        (
            rng.choice([None, *range(400)]),
            rng.choice([None, 0, 1, 2, 3]),
            rng.choice(roles),
            text or None,
        )
        for text in (
            "".join(rng.choices(DELIMITER_CONFLICTS, k=rng.randint(0, 6)))
            for _ in range(2500)
        )
    ]
    turns += turns[:50] + [
        (1, 9, "assistant", "long \\ " * 100_000),
        (2, 9, "assistant", ""),
    ]
    sorted_turns = sorted_tuples(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    )
    expected = []
    for conv_id, rows in groupby(sorted_turns, lambda row: row[0]):
        messages = [(role, text) for _, _, role, text in rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in messages))
        expected.append(
            (conv_id, len(messages), digest, len(loss_text), sha256(loss_text), True)
        )
    audit_df = audit_chats(
        format_chats(frame(spark, turns, TURNS_SCHEMA), turns_per_part=None)
    )
    assert (
        collect_sorted_tuples(
            audit_df,
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "round_trip",
        )
        == expected
    )
    assert "Python" not in get_query_plan(audit_df) and "Arrow" not in get_query_plan(
        audit_df
    )


def test_splits_long_conversation_into_parts(spark):
    chats_df = format_chats(
        frame(spark, [(1, n, "user", str(n)) for n in range(2500)], TURNS_SCHEMA)
    )
    assert collect_sorted_tuples(chats_df, "part", "n_turns", "round_trip") == [
        (0, 1024, True),
        (1, 1024, True),
        (2, 452, True),
    ]


def test_parser_returns_null_text_for_malformed_turns(spark):
    malformed_chats = [
        "### User: a### User: b</turn>\n",
        "### User: b</turn>\nmore",
        "hello ### User: b</turn>\n",
    ]
    assert evaluate(spark, lambda chat: parse_chat(chat)["text"], malformed_chats) == [
        [None, "b"],
        [None],
        [None, "b"],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(format_chats(frame(spark, [], TURNS_SCHEMA))) == []
