"""Read CSV message exports as ``(file_id, record_no, record_text)`` records, numbered from 0."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from chattally.functions.delimited import STANDARD, CsvDialect
from chattally.sources.file_streams import file_stream_reader
from chattally.sources.files import Folder
from chattally.workspace import materialize_with_metrics

# A file up to this size is split into records by the task that reads it, without a shuffle.
_WHOLE_FILE_BYTES = 32 * 1024 * 1024
# The size of a compressed file is not a reliable indicator of its uncompressed size.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_CHUNK_LINES = 10_000
_CHUNK_KEYS = ["file_id", "block_start", "chunk_no"]


def read_export_files(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = STANDARD,
    whole_file_bytes: int = _WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read records from the CSV files at ``path``, using each file's full path as its ID."""

    def create_reader() -> DataFrameReader:
        return spark.read.option("recursiveFileLookup", True)

    return extract_records(
        _texts(create_reader, path, dialect, whole_file_bytes), dialect
    )


def stream_export_texts(
    spark: SparkSession, path: str, dialect: CsvDialect
) -> DataFrame:
    """Stream raw text from ``path`` for ``extract_records``. Files never span micro-batches."""
    return _texts(lambda: file_stream_reader(spark), path, dialect, _WHOLE_FILE_BYTES)


def extract_records(
    raw_df: DataFrame, dialect: CsvDialect, folder: Folder | None = None
) -> DataFrame:
    """Extract records from freshly read text, with one row per small file or large-file line.

    Large files are processed in chunks, which are materialized in ``folder`` or a scratch folder.
    """
    is_whole = F.col("is_whole")
    records = _split_into_records(raw_df.filter(is_whole), F.col("text"), dialect)
    chunks, metrics = materialize_with_metrics(
        _chunk_lines(raw_df.filter(~is_whole), dialect), folder, chunks=F.count("*")
    )
    return (
        records.unionByName(_assemble_records(chunks, dialect))
        if metrics["chunks"]
        else records
    )


def split_files(files: DataFrame, dialect: CsvDialect = STANDARD) -> DataFrame:
    """Split whole files, stored as ``(file_id, file_bytes)``, into records.

    The task that reads a file only splits it; the records are then rebalanced across partitions.
    """
    return _split_into_records(files, dialect.text(F.col("file_bytes")), dialect).hint(
        "rebalance"
    )


def _texts(
    create_reader: Callable, path: str, dialect: CsvDialect, whole_file_bytes: int
) -> DataFrame:
    """Read small uncompressed files whole and all other files line by line.

    Spark pushes the size filter down to the file listing, so each file is read in only one mode.
    Line mode skips the byte order mark, so whole-file mode strips it too to give the same records.
    """
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    is_small &= ~F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    content = F.col("value").cast("binary")
    has_bom = F.substring(content, 1, 3) == codecs.BOM_UTF8
    content_without_bom = F.when(has_bom, F.substr(content, F.lit(4))).otherwise(
        content
    )

    def select_text(raw_df: DataFrame, is_whole: bool) -> DataFrame:
        return raw_df.filter(is_small if is_whole else ~is_small).select(
            F.lit(is_whole).alias("is_whole"),
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("block_start"),
            dialect.text(content_without_bom if is_whole else content).alias("text"),
        )

    files = select_text(create_reader().text(path, wholetext=True), is_whole=True)
    return files.union(
        select_text(
            create_reader().text(path, lineSep=dialect.line_end), is_whole=False
        )
    )


def _split_into_records(
    files: DataFrame, text: Column, dialect: CsvDialect
) -> DataFrame:
    records = files.select(
        "file_id", F.posexplode(dialect.records(text)).alias("number", "record")
    )
    record_no = F.col("number").cast("bigint").alias("record_no")
    return records.select("file_id", record_no, _record_text(F.col("record"), dialect))


def _chunk_lines(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Group consecutive lines into ``text`` chunks and compute their quote state transitions.

    A quoted field can span lines, so it is not yet known whether a chunk starts inside quotes.
    Each chunk is parsed for both cases: ``if_closed`` and ``if_open`` hold the number of records
    that end in it and whether it leaves a quote open.
    """

    def compute_transition(fragments_col: str) -> Column:
        leaves_open = F.element_at(fragments_col, -1).endswith(dialect.line_end)
        record_count = F.size(fragments_col) - leaves_open.cast("int")
        return F.struct(leaves_open.alias("leaves_open"), record_count.alias("ended"))

    start_states = {"if_closed": F.lit(False), "if_open": F.lit(True)}
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    return (
        lines.withColumn("line_no", F.monotonically_increasing_id())
        .withColumn("chunk_no", F.expr(f"line_no div {_CHUNK_LINES}"))
        .groupBy(*_CHUNK_KEYS)
        .agg(
            F.array_join(F.array_append(sorted_lines, ""), dialect.line_end).alias(
                "text"
            )
        )
        .withColumns(
            {name: _pieces(is_open, dialect) for name, is_open in start_states.items()}
        )
        .withColumns({name: compute_transition(name) for name in start_states})
    )


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's ``starts_open`` and ``ends_open`` flags and its record offset.

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. The state is
    therefore the last reset value, toggled once for every toggling chunk since.
    """
    window = Window.partitionBy("file_id").orderBy("block_start", "chunk_no")
    if_closed = F.col("if_closed.leaves_open")
    if_open = F.col("if_open.leaves_open")
    is_flipped = F.col("is_flipped")
    base_state = F.last(
        F.when(if_closed == if_open, if_closed != is_flipped), ignorenulls=True
    )
    record_count = F.when(F.col("starts_open"), F.col("if_open.ended")).otherwise(
        F.col("if_closed.ended")
    )
    return (
        chunks.withColumn(
            "is_flipped", F.count_if(if_closed & ~if_open).over(window) % 2 == 1
        )
        .withColumn(
            "ends_open", F.coalesce(base_state.over(window), F.lit(False)) != is_flipped
        )
        .withColumn("starts_open", F.lag("ends_open", default=False).over(window))
        .withColumn("ended_before", F.sum(record_count).over(window) - record_count)
        .select(*_CHUNK_KEYS, "starts_open", "ends_open", "ended_before")
    )


def _assemble_records(chunks: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Split each chunk independently, reassembling only the records that span chunk boundaries."""
    resolved_chunks = chunks.join(_resolve_chunk_boundaries(chunks), _CHUNK_KEYS)
    starts_open = F.col("starts_open")
    fragment = F.col("piece")
    is_continuation = starts_open & (F.col("position") == 0)

    def explode_fragments(df: DataFrame) -> DataFrame:
        fragments = F.posexplode(_pieces(starts_open, dialect)).alias(
            "position", "piece"
        )
        return df.select(*_CHUNK_KEYS, starts_open, "ended_before", fragments).select(
            *_CHUNK_KEYS,
            (F.col("ended_before") + F.col("position")).alias("record_no"),
            (is_continuation | fragment.endswith(dialect.line_end)).alias("is_part"),
            F.when(is_continuation, F.substr(fragment, F.lit(2)))
            .otherwise(fragment)
            .alias("piece"),
        )

    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block_start", "chunk_no", "piece"))
    )["piece"]
    reassembled_df = (
        explode_fragments(resolved_chunks.filter(starts_open | F.col("ends_open")))
        .filter("is_part")
        .groupBy("file_id", "record_no")
        .agg(F.array_join(sorted_fragments, "").alias("piece"))
    )
    complete_df = (
        explode_fragments(resolved_chunks)
        .filter(~F.col("is_part"))
        .select(*reassembled_df.columns)
    )
    return complete_df.union(reassembled_df).select(
        "file_id", "record_no", _record_text(fragment, dialect)
    )


def _pieces(starts_open: Column, dialect: CsvDialect) -> Column:
    """Split a chunk into record fragments, prepending a quote if it starts inside quotes."""
    return dialect.records(F.concat(F.when(starts_open, '"').otherwise(""), "text"))


def _record_text(text: Column, dialect: CsvDialect) -> Column:
    """Strip a file's trailing line terminator from a record, even after an unclosed quote.

    Dialects that terminate records with LF also accept CRLF.
    """
    text = _strip_suffix(text, dialect.line_end)
    return (_strip_suffix(text, "\r") if dialect.line_end == "\n" else text).alias(
        "record_text"
    )


def _strip_suffix(text: Column, suffix: str) -> Column:
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)
