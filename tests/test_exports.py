"""Tests for export and lookup files. All test data, including malformed records, is synthetic."""

import csv
import gzip
import io
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from chattally.functions.delimited import LEGACY, STANDARD, WINDOWS, CsvDialect
from chattally.jobs.publishing import (
    RecordCounts,
    publish_records,
    get_quarantine_table,
)
from chattally.operators import records
from chattally.operators.payloads import decode_fields
from chattally.schemas import EXPORT_COLUMNS, EXPORT_FILE_SCHEMA, EXPORT_RECORD_SCHEMA
from chattally.sources.exports import read_export_files, split_files
from chattally.sources.lookups import read_member_files, read_stop_words
from chattally.streaming.ingest import ExportPublisher
from chattally.streaming.runner import await_all
from chattally.workspace import session_settings
from tests.support import (
    delete_last_commit,
    frame,
    in_order,
    collect_sorted_rows,
    sort_rows,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "97",
    "spark.sql.files.openCostInBytes": "0",
}
PARAMETRIZE_READ_MODES = pytest.mark.parametrize(
    "whole", [0, 2**30], ids=["line by line", "whole"]
)


def random_rows(count):
    rng = random.Random(count)
    fragments = ["a", "é", " ", ",", '"', '""', "\\", "\n", "\r\n", '","', "x" * 60]

    def random_field():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    return [tuple(random_field() for _ in EXPORT_COLUMNS) for _ in range(count)]


def standard_file(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([EXPORT_COLUMNS, *rows])
    return buffer.getvalue().encode()


def legacy_file(rows):
    def quote_field(value):
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    lines = (",".join(map(quote_field, row)) for row in [EXPORT_COLUMNS, *rows])
    return "\r\n".join(lines).encode("latin-1")


def windows_file(rows):
    """Encode rows as minimally quoted CSV, alternating backslash-escaped and doubled quotes."""

    def format_field(index, value):
        text = value.replace("\\", "\\\\").replace('"', '""' if index % 2 else '\\"')
        return f'"{text}"' if set(value) & set('",\r\n') else text

    lines = (
        ",".join(map(format_field, range(7), row)) for row in [EXPORT_COLUMNS, *rows]
    )
    return "\r\n".join(lines).encode("cp1252")


def collect_accepted_values(records_df, dialect):
    accepted_df = records.accepted(records_df, dialect)
    return in_order(accepted_df.orderBy("record_no").select(*EXPORT_COLUMNS))


@pytest.mark.parametrize(
    ("dialect", "write"),
    [(STANDARD, standard_file), (LEGACY, legacy_file), (WINDOWS, windows_file)],
)
class TestRoundTrip:
    def test_file_split_across_many_partitions(self, spark, tmp_path, dialect, write):
        rows = random_rows(60)
        (tmp_path / "export.csv").write_bytes(write(rows))
        with session_settings(spark, SMALL_PARTITIONS_CONF):
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
            records_df = read_export_files(
                spark, str(tmp_path), dialect, whole_file_bytes=0
            )
            assert collect_accepted_values(records_df, dialect) == rows

    def test_small_and_large_files_in_same_directory(
        self, spark, tmp_path, dialect, write
    ):
        small_rows = random_rows(5)
        large_rows = random_rows(80)
        (tmp_path / "small.csv").write_bytes(write(small_rows))
        (tmp_path / "large.csv").write_bytes(write(large_rows))
        (tmp_path / "empty.csv").write_bytes(b"")
        records_df = read_export_files(
            spark, str(tmp_path), dialect, len(write(small_rows))
        )
        assert sort_rows(collect_accepted_values(records_df, dialect)) == sort_rows(
            small_rows + large_rows
        )

    def test_file_stored_in_binary_column(self, spark, dialect, write):
        rows = [*random_rows(200), ('long "text" \\ ' * 100_000,) * 7]
        files_df = frame(
            spark, EXPORT_FILE_SCHEMA, [(1, write(rows)), (2, b""), (3, write([]))]
        )
        assert collect_accepted_values(split_files(files_df, dialect), dialect) == rows


@PARAMETRIZE_READ_MODES
def test_splitting_sample_files_reproduces_landed_records(
    spark, samples, tmp_path, whole
):
    landed_pdf = pq.read_table(
        samples / "sf0.01" / "export_records.parquet"
    ).to_pandas()
    for file_id, file_pdf in landed_pdf.sort_values("record_no").groupby("file_id"):
        (tmp_path / str(file_id)).write_bytes(
            ("\n".join(file_pdf.record_text) + "\n").encode()
        )
    actual = [
        (int(path.rpartition("/")[2]), record_no, text)
        for path, record_no, text in in_order(
            read_export_files(spark, str(tmp_path), STANDARD, whole)
        )
        if record_no
    ]
    assert sort_rows(actual) == sort_rows(
        landed_pdf[landed_pdf.record_no > 0].itertuples(index=False, name=None)
    )


@PARAMETRIZE_READ_MODES
def test_unbalanced_quote_rejects_only_affected_record(spark, tmp_path, whole):
    (tmp_path / "export.csv").write_text(
        'header\na,5" disk,c,d,e,f,g\na,b,c,d,e,f,g\na,"cut\noff'
    )
    records_df = read_export_files(spark, str(tmp_path), STANDARD, whole)
    assert collect_sorted_rows(records_df.select("record_no", records.verdict())) == [
        (0, "header"),
        (1, "rejected"),
        (2, "accepted"),
        (3, "rejected"),
    ]


@pytest.mark.parametrize(
    "charset", ["UTF-8", "windows-1252", "ISO-8859-15", "latin1", "US-ASCII"]
)
def test_supported_charsets_decode_identically_in_both_read_modes(
    spark, tmp_path, charset
):
    content = "l’œuf à 5 €".encode(charset, "replace") + b"\x81"
    content_with_bom = '\ufeff"two\nlines"\n'.encode() + content
    (tmp_path / "plain.csv").write_bytes(content_with_bom)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content_with_bom))
    expected = sort_rows(
        [(0, '"two\nlines"'), (1, content.decode(charset, "replace"))] * 2
    )
    for whole_file_bytes in (0, 2**30):
        records_df = read_export_files(
            spark, str(tmp_path), CsvDialect(charset), whole_file_bytes
        )
        assert collect_sorted_rows(records_df.drop("file_id")) == expected


def test_dialect_rejects_charset_not_splittable_on_newlines():
    with pytest.raises(ValueError, match="single-byte"):
        CsvDialect("UTF-16")


@pytest.mark.parametrize("dialect", [STANDARD, LEGACY, WINDOWS])
def test_malformed_files_yield_same_records_in_both_read_modes(
    spark, tmp_path, dialect
):
    rng = random.Random(4)
    for file_no in range(25):
        fragments = rng.choices(["a", ",", '"', ',"', "\\", "\r", "\n", "\r\n"], k=40)
        (tmp_path / str(file_no)).write_bytes("".join(fragments).encode())
    whole_file_rows = collect_sorted_rows(
        read_export_files(spark, str(tmp_path), dialect)
    )
    for partition_bytes in ("11", "999"):
        conf = SMALL_PARTITIONS_CONF | {
            "spark.sql.files.maxPartitionBytes": partition_bytes
        }
        with session_settings(spark, conf):
            assert (
                collect_sorted_rows(read_export_files(spark, str(tmp_path), dialect, 0))
                == whole_file_rows
            )


def test_rejected_records_include_reason(spark):
    cases = {
        "": ("too_few_fields", 1),
        'a,b,c,d,e,"f,g"': ("too_few_fields", 6),
        "a,b,c,d,e,f,g,": ("too_many_fields", 8),
        'a,b,c,d,e,f,"g': ("bad_quoting", None),
        'a,b,c,d,e,f,"g"h': ("bad_quoting", None),
        'a,b,c,d,e,f,"g\\"h"': ("bad_quoting", None),
        "a,b,c,d,e,f,g\n": ("bad_quoting", None),
    }
    records_df = frame(
        spark, EXPORT_RECORD_SCHEMA, [(1, n, text) for n, text in enumerate(cases, 1)]
    )
    rejected_rows = records.rejected(records_df).collect()
    assert {
        row.record_text: (row.reason, row.field_count) for row in rejected_rows
    } == cases


def test_recovers_records_malformed_from_message_field_onward(spark):
    expected_by_suffix = {
        "hi": ("missing_attachments", "hi", "", ""),
        "well, hi,": ("unquoted_commas", "well, hi", "", ""),
        '"a,b",https://f.test/1,https://f.test/2': (
            "extra_fields",
            "a,b",
            "https://f.test/1,https://f.test/2",
            "",
        ),
        ",,1,0": ("extra_fields", "", "", "1,0"),
        "wait,, really now,": ("extra_fields", "wait", "", " really now"),
        "see,https://a.test/x, it is,": (
            "extra_fields",
            "see",
            "https://a.test/x",
            " it is",
        ),
    }
    unrecoverable = [
        "",
        "d,c,900",
        "d,c,900,Attic, the,1,hi,",
        'd,c,900,Attic,1,"cut off',
    ]
    texts = [
        *(f"d,c,900,Attic,1,{suffix}" for suffix in expected_by_suffix),
        *unrecoverable,
    ]
    records_df = frame(
        spark, EXPORT_RECORD_SCHEMA, [(1, n, text) for n, text in enumerate(texts, 1)]
    )
    recovered_df = records.recover_rejected_records(
        records.rejected(records_df)
    ).orderBy("record_no")
    actual_df = recovered_df.select("repair", "message", "attachments", "unused_text")
    assert in_order(actual_df) == list(expected_by_suffix.values())


def test_publishing_accounts_for_every_record(spark, store, log):
    texts = ["a,b,c,d,e,f,header", "a,b,c,d,e,f,", "a,b,c,d,e,f,", "short"]
    records_df = frame(
        spark, EXPORT_RECORD_SCHEMA, [(1, n, text) for n, text in enumerate(texts)]
    )
    counts = publish_records(records_df, log, get_quarantine_table(store))
    assert counts == RecordCounts(headers=1, accepted=2, rejected=1)
    assert (
        collect_sorted_rows(decode_fields(log.read()).select("origin", "attachments"))
        == [("1", "")] * 2
    )
    assert collect_sorted_rows(get_quarantine_table(store).read()) == [
        ("1", 3, "too_few_fields", 1, "short")
    ]


def test_publishing_is_idempotent(spark, store, log, monkeypatch):
    def publish(file_id):
        texts = enumerate(["header", "a,b,c,d,e,f,", "short"])
        records_df = frame(
            spark, EXPORT_RECORD_SCHEMA, [(file_id, n, text) for n, text in texts]
        )
        publish_records(records_df, log, get_quarantine_table(store))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(log, "publish", lambda *_: 1 / 0)
        publish(1)
    for file_id in (2, 1, 1):
        publish(file_id)
    assert collect_sorted_rows(log.read().select("origin")) == [("1",), ("2",)]
    assert collect_sorted_rows(
        get_quarantine_table(store).read().select("file_id")
    ) == [("1",), ("2",)]


def test_missing_export_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_export_files(spark, str(tmp_path / "absent"))


def test_dialect_rejects_empty_escape_character():
    with pytest.raises(ValueError, match="one character"):
        CsvDialect(escape="")


def test_watched_files_are_published_exactly_once_across_restarts(
    spark, tmp_path, store, log, runner
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    publisher = ExportPublisher(log, get_quarantine_table(store))

    (input_dir / "first.csv").write_text('header\na,b,c,d,e,"two\nlines",g\nshort\n')
    await_all(publisher.watch_files(spark, str(input_dir), runner))
    delete_last_commit(runner, "publishing")
    (input_dir / "years old.csv").write_text("header\na,b,c,d,e,later,g\n")
    os.utime(input_dir / "years old.csv", (1e9, 1e9))
    await_all(publisher.watch_files(spark, str(input_dir), runner))

    assert collect_sorted_rows(decode_fields(log.read()).select("message")) == [
        ("later",),
        ("two\nlines",),
    ]
    assert collect_sorted_rows(
        get_quarantine_table(store).read().select("record_text")
    ) == [("short",)]


def test_member_files_are_read_as_five_string_columns(spark, tmp_path):
    lines = [
        '0012345678901234567; a ;"x;y";when;r, s;extra',
        "  ",
        "",
        '2;5" disk;"";',
        '#3;"a"b"',
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes("\r\n".join(["any header", *lines]).encode())
    expected = [
        ("0012345678901234567", " a ", "x;y", "when", "r, s"),
        ("2", '5" disk', None, None, None),
        ("#3", 'a"b', None, None, None),
    ]
    assert collect_sorted_rows(read_member_files(spark, str(tmp_path))) == sort_rows(
        expected * 2
    )


def test_stop_words_are_read_verbatim_and_deduplicated(spark, tmp_path):
    (tmp_path / "stop.txt").write_bytes("le\r\nle\nLe\ntrès \n".encode())
    assert collect_sorted_rows(read_stop_words(spark, str(tmp_path))) == [
        ("Le",),
        ("le",),
        ("très ",),
    ]
