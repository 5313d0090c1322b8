"""Rendering conversations as training text that provably reads back as the same turns, in built-in functions only.

    conversation = turn*
    turn         = "### " label ": " body "</turn>" line feed

The parser cuts before every ``### `` and ends a body at its first ``</turn>``. In a body, a backslash before a
backslash, ``#`` or ``/`` is dropped. Each turn is rendered, parsed again and compared with its source; while they
differ, one more kind of content is escaped. Texts without a conflict therefore stay exactly as they were written.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshelve.operators.tuning import compute_once, repartition_small_input

TURN_START = "### "
TURN_END = "</turn>"
# The escapes, in the order in which they are tried.
ESCAPES = (("\\", "\\\\"), (TURN_END, "<\\/turn>"), (TURN_START, "##\\# "))
ROLES = ("system", "user", "assistant", "tool")
TRAINED_ROLE = "assistant"

_TURN_PATTERN = rf"(?s)\A{TURN_START}([^: ]+): (.*?){TURN_END}"


def unescape(body: Column) -> Column:
    return F.regexp_replace(body, r"\\([\\#/])", "$1")


def _role_header(role: Column) -> Column:
    """The usual roles are capitalised; any other is percent-encoded after a tilde, so that it cannot hold a marker."""
    label = F.when(role.isin(*ROLES), F.initcap(role)).otherwise(
        F.concat(F.lit("~"), F.url_encode(role))
    )
    return F.concat(F.lit(TURN_START), label, F.lit(": "))


def parse_chat(formatted: Column) -> Column:
    """The turns of a rendered text as an array of (``role``, ``text``); null for a stretch that breaks the grammar."""

    def parse_turn(stretch: Column) -> Column:
        label = F.regexp_extract(stretch, rf"\A{TURN_START}([^: ]+)", 1)
        body = F.regexp_extract(stretch, _TURN_PATTERN, 2)
        return F.struct(
            stretch.alias("stretch"), label.alias("label"), body.alias("body")
        )

    def read_turn(turn: Column) -> Column:
        label = turn["label"]
        role = F.when(
            label.startswith("~"), F.try_url_decode(F.substr(label, F.lit(2)))
        ).otherwise(F.lower(label))
        whole = turn["stretch"] == F.concat(
            F.lit(TURN_START), label, F.lit(": "), turn["body"], F.lit(f"{TURN_END}\n")
        )
        return F.when(
            whole, F.struct(role.alias("role"), unescape(turn["body"]).alias("text"))
        )

    return F.transform(
        F.transform(F.split(formatted, f"(?={TURN_START})"), parse_turn), read_turn
    )


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under a loss mask, unescaped, with nothing between the spans."""

    def body(span: Column) -> Column:
        return unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, body), "")


def _render_turn(header: Column, role: Column, text: Column) -> Column:
    """The least escaped rendering of a turn that parses back to exactly that turn."""
    bodies = [text]
    for conflict, escaped in ESCAPES:
        bodies.append(F.replace(bodies[-1], F.lit(conflict), F.lit(escaped)))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    attempts = [F.concat(header, body, F.lit(f"{TURN_END}\n")) for body in bodies]
    return F.coalesce(
        *(F.when(parse_chat(attempt) == source, attempt) for attempt in attempts[:-1]),
        attempts[-1],
    )


def format_chats(turns: DataFrame, turns_per_part: int | None = 1024) -> DataFrame:
    """Render rows (``conv_id``, ``turn``, ``role``, ``text``) as one ``formatted`` text for each conversation.

    ``loss_spans`` are the ranges [``start``, ``end``) of code points that hold the assistant's texts. ``n_escaped`` of
    the ``n_turns`` needed escapes, and ``round_trip`` says that the whole text parses back to its source. An endless
    conversation cannot fill one task, as each ``turns_per_part`` turn numbers make a row of their own, numbered
    ``part``. With None, conversations stay whole.

    A null role or text counts as empty, and invalid UTF-8 as the replacement character. Rows are ordered by turn, null
    last, then by role and text. Repeated rows are repeated turns, and rows without ``conv_id`` are one conversation.
    Other columns are ignored, and an empty table gives no rows.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in ("role", "text")
    )
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    source = repartition_small_input(turns).select(
        "conv_id", part.alias("part"), "turn", role.alias("role"), text.alias("text")
    )
    source = source.withColumn("header", _role_header(F.col("role")))
    frame = F.length("header") + len(f"{TURN_END}\n")
    rendered = compute_once(
        source, "rendered", _render_turn(F.col("header"), F.col("role"), F.col("text"))
    ).select(
        "conv_id",
        "part",
        "turn",
        "role",
        "rendered",
        F.length("header").alias("header_chars"),
        F.xxhash64("role", "text").alias("source_hash"),
        (F.length("rendered") > frame + F.length("text")).alias("escaped"),
    )

    size = F.length("rendered")
    body = F.substring(
        "rendered",
        F.col("header_chars") + 1,
        size - F.col("header_chars") - len(f"{TURN_END}\n"),
    )
    in_order = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", unescape(body)
    )
    end = (
        F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    placed = rendered.repartition("conv_id", "part").withColumn("end", end)
    body_start = F.col("end") - size + F.col("header_chars")
    body_end = F.col("end") - len(f"{TURN_END}\n")
    span = F.struct(body_start.alias("start"), body_end.alias("end"))
    chats = placed.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.count_if("escaped").alias("n_escaped"),
        F.sort_array(F.collect_list(F.struct("end", "rendered", "source_hash"))).alias(
            "turns"
        ),
        F.sort_array(F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span))).alias(
            "loss_spans"
        ),
    )
    chats = chats.withColumn("formatted", F.array_join("turns.rendered", ""))
    recovered = F.transform(
        parse_chat(F.col("formatted")),
        lambda turn: F.xxhash64(turn["role"], turn["text"]),
    )
    return chats.withColumn("round_trip", recovered == F.col("turns.source_hash")).drop(
        "turns"
    )


def audit_chats(chats: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of the turns and of the trained text, read back from ``formatted`` and its mask."""
    turns = parse_chat(F.col("formatted"))
    trained = masked_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return chats.withColumns({"turns": turns, "trained": trained}).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
        "round_trip",
    )
