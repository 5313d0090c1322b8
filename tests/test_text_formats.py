"""Tests for COPY text, CSV and report I/O using files on disk. All personal data and malformed lines are synthetic."""

import csv
import io
from datetime import UTC, datetime
from decimal import Decimal

from hypothesis import given

from reshelve.operators.screening import filter_accepted
from reshelve.plans.fines import fines_report
from reshelve.plans.holdings import blank_barcode_export
from reshelve.schemas import (
    COPIES,
    BOOLEAN,
    HOLDINGS,
    TIMESTAMP,
    LONG,
    MONEY,
    TEXT,
    columns,
)
from reshelve.sources.copy_text import read_copy_text, write_copy_text
from reshelve.sources.header_csv import (
    read_header_csv,
    read_reject_csv,
    write_reject_csv,
)
from reshelve.sources.raw_files import read_csv_records, read_lines
from tests.brute_force import formats
from tests.support import (
    list_data_files,
    read_published_stage,
    session_settings,
    read_output_text,
    text_batch_strategy,
    collect_sorted_tuples,
    write_export,
)

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [("f", rec_no, line) for rec_no, line in enumerate(lines, 2)],
        "file_name string, rec_no long, line string",
    )


@given(
    texts=text_batch_strategy("\\", "\\\\", "N", "t", "n", "v", "x", "é", "\n", "\t")
)
def test_copy_text_unescapes_left_to_right(spark, texts):
    rows = collect_sorted_tuples(
        read_copy_text(create_lines_df(spark, texts), columns(text=TEXT)),
        "rec_no",
        "reason",
        "text",
    )
    expected = [
        (
            ("cell_count", None)
            if "\t" in text
            else (None, *formats.parse_copy_text_line(text))
        )
        for text in texts
    ]
    assert [row[1:] for row in rows] == expected


@given(texts=text_batch_strategy('"', '""', ",", '",', "a", " ", "\\", "\n"))
def test_strict_csv_parsing_matches_reference(spark, texts):
    rows = collect_sorted_tuples(
        read_header_csv(create_lines_df(spark, texts), columns(a=TEXT, b=TEXT)),
        "rec_no",
        "reason",
        "a",
        "b",
    )
    expected = [formats.parse_csv_line(text, loose=False) or [] for text in texts]
    assert [row[1:] for row in rows] == [
        (None, *fields) if len(fields) == 2 else ("malformed", None, None)
        for fields in expected
    ]


@given(texts=text_batch_strategy("\\", "\\N", "\t", "\n", "\r", "\b", '"', " ", "😀"))
def test_copy_text_round_trips(spark, tmp_path_factory, texts):
    output_dir = str(tmp_path_factory.mktemp("bulk") / "text")
    schema = columns(id=LONG, text=TEXT, flag=BOOLEAN, price=MONEY, seen=TIMESTAMP)
    seen_at = datetime(2024, 3, 10, 2, 30, 0, 120, tzinfo=UTC)
    rows = [
        (-1, None, None, None, None),
        *(
            (row_id, text, row_id % 2 == 0, Decimal("-0.50"), seen_at)
            for row_id, text in enumerate(texts)
        ),
    ]
    write_copy_text(spark.createDataFrame(rows, schema), output_dir)
    assert (
        collect_sorted_tuples(
            read_copy_text(read_lines(spark, output_dir), schema), *schema.names
        )
        == rows
    )


@given(texts=text_batch_strategy('"', ",", "\n", "\r", "\\", "#", " ", "\t", "a"))
def test_reject_csv_round_trips_with_minimal_quoting(spark, tmp_path_factory, texts):
    def format_csv_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if text == "" or set(text or "") & set('",\r\n')
            else text or ""
        )

    output_dir = str(tmp_path_factory.mktemp("csv") / "rows")
    schema = columns(id=LONG, text=TEXT)
    rows = list(enumerate([None, *texts]))
    write_reject_csv(spark.createDataFrame(rows, schema), output_dir)
    assert collect_sorted_tuples(read_reject_csv(spark, output_dir)) == sorted(
        (f"{row_id},{format_csv_field(text)}",) for row_id, text in rows
    )


def test_lines_are_numbered_per_file_across_partitions(spark, tmp_path):
    line_counts = {"a b+%.txt": 3000, "short.txt": 2, "empty.txt": 0}
    for name, count in line_counts.items():
        (tmp_path / name).write_bytes(
            "".join(f"{line_no}\r\n" for line_no in range(1, count + 1)).encode()
        )
    with session_settings(spark, SMALL_PARTITION_CONF):
        lines = collect_sorted_tuples(read_lines(spark, str(tmp_path)))
    assert lines == [
        (name, line_no, str(line_no))
        for name, count in line_counts.items()
        for line_no in range(1, count + 1)
    ]


def test_multiline_csv_records_are_reassembled_across_partitions(spark, tmp_path):
    templates = [
        "{},plain,x",
        '{},"two\nlines",x',
        '{},"\n\n","a ""b""\r\nc"',
        '{},"ends\n",x',
    ]
    records = [templates[i * i % 7 % 4].format(i) for i in range(1, 1200)] + [
        templates[3].format(0)
    ]
    (tmp_path / "long.csv").write_bytes(
        "".join(f"{record}\r\n" for record in records).encode()
    )
    with session_settings(spark, SMALL_PARTITION_CONF):
        actual = collect_sorted_tuples(
            read_csv_records(spark, str(tmp_path), width=3), "rec_no", "line"
        )
    assert actual == list(enumerate(records, 1))


def test_unbalanced_quote_does_not_merge_lines(spark, tmp_path):
    records_by_file = {
        "inside.csv": [
            '1,O"Neil,x',
            '2,"two\nlines",x',
            '3,"unclosed,x',
            '4,"a\n\nb","c\nd"',
            '5,"a',
            'y",too,wide',
        ],
        "wrong width.csv": [
            '1,"stray,x,y',
            *(f"{i},a,b,c" for i in range(2, 400)),
            'end",a,b,c',
        ],
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_text("\n".join(records))
    with session_settings(spark, SMALL_PARTITION_CONF):
        actual = collect_sorted_tuples(read_csv_records(spark, str(tmp_path), width=3))
    assert actual == [
        (name, *record)
        for name, records in records_by_file.items()
        for record in enumerate(records, 1)
    ]


def test_subdirectories_are_read_and_hidden_files_are_logged_as_skipped(
    spark, tmp_path
):
    file_names = ["a.csv", "_b.csv", "branch/a.csv", "year=2024/c.csv", ".old/d.csv"]
    data_dir = write_export(
        tmp_path,
        "fines",
        {"_SUCCESS": "", **dict.fromkeys(file_names, "banner\nCopyID\n1\n")},
    )
    fines_df = fines_report(spark, data_dir, f"{data_dir}/out")
    assert collect_sorted_tuples(fines_df, "file_name") == [
        ("a.csv",),
        ("branch/a.csv",),
        ("year=2024/c.csv",),
    ]
    error_log_df = read_published_stage(spark, f"{data_dir}/out", "fines_report").read(
        "error_log"
    )
    assert collect_sorted_tuples(error_log_df, "file_name", "reason") == [
        (".old/d.csv", "skipped_file"),
        ("_b.csv", "skipped_file"),
    ]


def test_fines_report_text_preserves_input_order(spark, tmp_path):
    reports = {
        "2.csv": "banner\nOutstandingFine,CopyID\n3.00,0\n",
        "1.csv": 'banner\nCopyID,FineNote,Title,CopyID,OutstandingFine\nx,Late,Atlas,4 2,1.50\n"open\nx,Lost,0,7\n',
    }
    data_dir = write_export(tmp_path, "fines", reports)
    fines_report(spark, data_dir, f"{data_dir}/out")
    stage = read_published_stage(spark, f"{data_dir}/out", "fines_report")
    report_text = read_output_text(stage.path("fines_text"))
    assert (
        report_text
        == "33577000000042\nLate\nAtlas\n1.50\n\n33577000000007\nLost\n\n\n0\n\n3.00\n\n"
    )
    assert collect_sorted_tuples(stage.read("error_log")) == [
        ("1.csv", 4, "unclosed_quote", '"open')
    ]


def test_every_blank_barcode_file_has_full_header(spark, tiny, tmp_path):
    blank_count = blank_barcode_export(spark, tiny, str(tmp_path)).count()
    output_dir = read_published_stage(spark, tmp_path, "blank_barcode_export").path(
        "blank_barcodes_csv"
    )
    for path in list_data_files(output_dir):
        header, *records = csv.reader(
            io.StringIO(path.read_bytes().decode(), newline="")
        )
        assert header == COPIES.names + HOLDINGS.names and all(
            len(record) == 40 for record in records
        )
    schema = columns(**{field.name: field.dataType for field in [*COPIES, *HOLDINGS]})
    assert (
        filter_accepted(
            read_header_csv(read_csv_records(spark, output_dir, 40), schema)
        ).count()
        == blank_count
        > 0
    )
