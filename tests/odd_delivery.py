"""Fuzz a sample delivery within its key constraints: nulls at any depth, edge-case strings, duplicates and hot keys.

All corrupted values are synthetic test data.
"""

import random
from pathlib import Path

from tests.support import add_parquet_file, read_table

# Per table: the non-nullable columns, and the skewed columns, where one value fills about a third of the rows.
TABLE_LAYOUTS = {
    "accounts": (["id", "usrname"], ["family_name"]),
    "call_numbers": (["id"], ["record"]),
    "circulations": (["id"], ["target_copy"]),
    "copies": (["id", "deleted"], ["barcode"]),
    "export_records": (["file_name", "rec_no", "kind"], []),
    "holdings": (["hseq"], ["egid", "l_barcode"]),
    "incoming_records": (["rec_no"], ["datafields"]),
    "lookups": (["entry_no", "kind"], []),
    "metarecords": (["id"], []),
    "patrons": (["row_no"], ["postal_code"]),
    "record_entries": (["id", "deleted"], ["fingerprint"]),
    "record_merges": ([], ["lead_id"]),
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "  ",
    "\t",
    "\r",
    "\n",
    "\\",
    "\\N",
    '"',
    '""',
    ",",
    "0",
    "-",
    "#",
    "<&>",
    "|",
    "$",
    "É",
    "😀",
    "\xa0",
]
EDGE_CASE_BYTES = [b"", b" ", b"7", b"&", b"\x1b", b"\x1e", b"\x1f", b"\xe2", b"\xff"]


def _fuzz_value(value, rng: random.Random):
    draw = rng.random()
    if draw < 0.03:
        return None
    if isinstance(value, dict):
        return {name: _fuzz_value(item, rng) for name, item in value.items()}
    if isinstance(value, list):
        return (
            []
            if draw < 0.05
            else [
                _fuzz_value(item, rng)
                for item in (value + value[:1] if draw < 0.1 else value)
            ]
        )
    if isinstance(value, str) and draw < 0.1:
        noise = rng.choice(EDGE_CASE_STRINGS)
        pos = rng.randint(0, len(value))
        return rng.choice(
            [
                noise,
                noise + value,
                value + noise,
                value[:pos] + noise + value[pos:],
                value.swapcase(),
            ]
        )
    if isinstance(value, bytes) and value and draw < 0.3:
        pos = rng.randrange(len(value))
        return value[:pos] + rng.choice(EDGE_CASE_BYTES) + value[pos + 1 :]
    return value


def write_fuzzed_delivery(source_dir: str, out_dir: Path, seed: str) -> str:
    rng = random.Random(seed)
    for name, (required_columns, skewed_columns) in TABLE_LAYOUTS.items():
        originals = read_table(source_dir, name)
        hot_key_row = rng.choice(originals)
        rows = []
        for original in originals:
            row = dict(original)
            is_header = (
                name == "export_records"
                and row["rec_no"] == 2
                and row["file_name"].endswith("1.csv")
            )
            for column in (
                column
                for column in row
                if column not in required_columns and not is_header
            ):
                if column in skewed_columns and rng.random() < 1 / 3:
                    row[column] = hot_key_row[column]
                else:
                    row[column] = _fuzz_value(
                        (
                            rng.choice(originals)[column]
                            if rng.random() < 0.04
                            else row[column]
                        ),
                        rng,
                    )
            rows.append(row)
        if name == "patrons":
            # Rows with the same row_no must be exact duplicates.
            rows = list({row["row_no"]: row for row in rows}.values())
        if name in ("patrons", "record_merges"):
            rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        add_parquet_file(out_dir, name, rows[::2])
        add_parquet_file(out_dir, name, rows[1::2])
    return str(out_dir)
