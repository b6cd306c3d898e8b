"""Readers for raw text files that start with header lines.

Files are stored either as table rows or in a folder. Both are read as chunks: rows of ``file_name``,
``modified_at``, ``head`` (the header lines) and ``text`` (a block of data lines). Each chunk can be parsed
independently, so a very large file is spread across tasks instead of causing skew.

Files are split as Latin-1, which maps each byte to one character. Lines are then decoded with the files' ``encoding``.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    decode,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
    zip_with,
)

from stormcell.functions.text import latin1_to_utf8, latin1_to_windows_1252
from stormcell.functions.times import from_instant
from stormcell.scaling.joins import lookup_join, repartition_for_fanout
from stormcell.scaling.sizes import is_small_scan

DEFAULT_ENCODING = "windows-1252"
ENCODINGS = {DEFAULT_ENCODING: latin1_to_windows_1252, "utf-8": latin1_to_utf8}

_FILE_COLUMNS = ("file_name", "modified_at")


class RawFiles(Protocol):
    """A collection of raw input files."""

    encoding: str

    def names(self) -> DataFrame:
        """Return the ``file_name`` of each file, including empty files."""

    def heads(self, head_lines: int) -> DataFrame:
        """Return one row per file with only its header lines, in ``head``."""

    def chunks(self, head_lines: int) -> DataFrame:
        """Return the lines after each file's header, in chunks."""


@dataclass(frozen=True)
class FileTable:
    """Files stored as rows of ``file_name``, ``modified_at`` and ``content``.

    Files are chunked before decoding, but each must still fit in a task's memory. Use ``FileFolder`` for huge files.
    """

    files: DataFrame
    encoding: str = DEFAULT_ENCODING
    chunk_bytes: int = 256 << 10

    def names(self) -> DataFrame:
        return self.files.select("file_name")

    def heads(self, head_lines: int) -> DataFrame:
        """Return each file's header lines without decoding the rest of the file."""
        return self.files.select(*_FILE_COLUMNS, self._head(head_lines))

    def chunks(self, head_lines: int) -> DataFrame:
        """Split the files into chunks, repartitioning only if the table is too small to use every core."""
        # Binding the content to a lambda argument fetches it once per row instead of once per chunk.
        chunk_array = transform(
            array("content"), lambda content: self._pieces(content, head_lines)
        )[0]
        chunks_df = self.files.select(*_FILE_COLUMNS, self._head(head_lines), "content")
        chunks_df = chunks_df.select(
            *_FILE_COLUMNS, "head", posexplode(chunk_array).alias("number", "text")
        )
        if is_small_scan(self.files):
            chunks_df = repartition_for_fanout(chunks_df, "file_name", "number")
        return chunks_df.drop("number").withColumn("text", _decode_latin1(col("text")))

    def _head(self, head_lines: int) -> Column:
        lines = split(_decode_latin1(_first_lines(col("content"), head_lines)), "\n")
        return transform(lines, lambda line: _clean_line(line, self.encoding)).alias(
            "head"
        )

    def _pieces(self, content: Column, head_lines: int) -> Column:
        """Split the bytes after the header at the first newline in each block of ``chunk_bytes``."""
        file_size = length(content)
        chunk_size = lit(self.chunk_bytes)

        def find_next_newline(start: Column) -> Column:
            offset = length(_first_lines(substr(content, start + 1, chunk_size), 1))
            return when(offset < chunk_size, start + offset)

        block_starts = sequence(
            length(_first_lines(content, head_lines)), file_size, chunk_size
        )
        chunk_starts = array_compact(transform(block_starts, find_next_newline))
        chunk_ends = F.slice(
            array_append(chunk_starts, file_size), 2, size(block_starts)
        )
        return zip_with(
            chunk_starts,
            chunk_ends,
            lambda start, end: substr(content, start + 1, end - start),
        )


@dataclass(frozen=True)
class FileFolder:
    """Files stored in a folder. They are read in input splits, so they can be any size, and may be compressed."""

    spark: SparkSession
    folder: str
    encoding: str = DEFAULT_ENCODING

    def names(self) -> DataFrame:
        # Scans skip empty files, so take the names from the scan's file listing, without leaving the JVM.
        jvm = self.spark._jvm
        text_df = self.spark.read.text(self.folder)
        input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            text_df._jdf.inputFiles()
        )
        paths = self.spark._jsparkSession.createDataset(
            input_files, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(paths.toDF(), self.spark).select(
            _decode_file_name(substring_index("value", "/", -1))
        )

    def heads(self, head_lines: int) -> DataFrame:
        """Read each file's header lines from its first split. ``head`` is null for an empty file."""
        return self.names().join(self._heads(head_lines), "file_name", "left")

    def chunks(self, head_lines: int) -> DataFrame:
        """Return one chunk per data line."""
        first_splits_df = (
            self._numbered_first_splits()
            .where(col("number") > head_lines)
            .drop("number")
        )
        other_splits_df = self._lines(col("_metadata.file_block_start") > 0)
        lines_df = first_splits_df.unionByName(other_splits_df).select(
            *_FILE_COLUMNS, col("line").alias("text")
        )
        return lookup_join(lines_df, self._heads(head_lines), _FILE_COLUMNS)

    def _lines(self, split_filter: Column) -> DataFrame:
        text_df = (
            self.spark.read.option("lineSep", "\n")
            .text(self.folder)
            .where(split_filter)
        )
        return text_df.select(
            _decode_file_name(col("_metadata.file_name")),
            from_instant(col("_metadata.file_modification_time")).alias("modified_at"),
            _decode_latin1(col("value").cast("binary")).alias("line"),
        )

    def _numbered_first_splits(self) -> DataFrame:
        """Number the lines of each file's first split only, to separate header lines from data lines."""
        return (
            self._lines(col("_metadata.file_block_start") == 0)
            .withColumn("number", monotonically_increasing_id())
            .withColumn(
                "number",
                row_number().over(Window.partitionBy(*_FILE_COLUMNS).orderBy("number")),
            )
        )

    def _heads(self, head_lines: int) -> DataFrame:
        sorted_lines = sort_array(collect_list(struct("number", "line")))["line"]
        header = transform(sorted_lines, lambda line: _clean_line(line, self.encoding))
        header_lines_df = self._numbered_first_splits().where(
            col("number") <= head_lines
        )
        return header_lines_df.groupBy(*_FILE_COLUMNS).agg(header.alias("head"))


def explode_lines(chunks_df: DataFrame, encoding: str) -> DataFrame:
    """Explode chunks into one row per non-blank ``line``, decoded and stripped of its line ending."""
    lines_df = chunks_df.withColumn("line", explode(split("text", "\n"))).drop(
        "head", "text"
    )
    return lines_df.where(~trim("line").isin("", "\r")).withColumn(
        "line", _clean_line(col("line"), encoding)
    )


def _decode_file_name(encoded_name: Column) -> Column:
    # Spark reports the name URI-encoded, where a plus sign is a literal rather than a space.
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def _first_lines(content: Column, num_lines: int) -> Column:
    return substring_index(content.cast("string"), "\n", num_lines).cast("binary")


def _decode_latin1(content: Column) -> Column:
    return decode(content, "ISO-8859-1")


def _clean_line(line: Column, encoding: str) -> Column:
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return ENCODINGS[encoding](stripped_line)
