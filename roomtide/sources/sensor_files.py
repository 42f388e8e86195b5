"""Folders of headerless sensor files, laid out as ``.../<room>/<sensor>.csv``."""

import posixpath
import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from roomtide.functions.text import (
    evaluate_once,
    field,
    is_blank,
    is_sensor_file,
    parse_epoch,
    parse_number,
    room_from_path,
    sensor_of_file,
    split_fields,
)
from roomtide.session import parallelism
from roomtide.sources.storage import walk_files, get_qualified_uri, get_or_init_number
from roomtide.sources.tables import Reader, file_stream

# Read whole lines and split them later, so long lines, quotes and control characters drop no rows.
FILE_SCHEMA = "line STRING"
_READ_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
}
# File and folder names that Spark's readers ignore.
_HIDDEN_NAME = re.compile(r"\A_[^=]*\Z|\A\.|\._COPYING_\Z")
_MAX_FILES_IN_ERROR = 20

MIN_LINES_PER_PIECE = 5_000
MAX_LINES_PER_CHUNK = 500_000
# By default Spark packs this many small files into one task, largest first.
_FILES_PER_TASK = 32
_MAX_NAME_LENGTH = 240
# Markers that unpacking adds to a path besides percent-encoding: the folder for chunks after the
# first, the separator that splits an overlong name, and the padding on an empty or hidden name.
_ESCAPE_PATTERN = r"\A~-?\d+/|\+/|~"


class HiddenFilesError(RuntimeError):
    """Raised when a folder contains sensor files that Spark would silently skip."""


@dataclass(frozen=True)
class SensorFolder:
    """A folder with sensor files at any depth. Each line is ``epoch_seconds,reading``.

    Spark cannot read a file if its name, or that of a parent folder, starts with ``_`` or ``.``.
    Such sensor files are reported in a ``HiddenFilesError`` unless ``skip_hidden`` is set.
    """

    path: str
    skip_hidden: bool = False

    def refuse_hidden_files(self, spark: SparkSession) -> None:
        """Raise on hidden sensor files. Runs before reading; repeat periodically when streaming."""
        if self.skip_hidden:
            return
        hidden_paths = (
            "/".join(parts)
            for parts in walk_files(spark, self.path)
            if len(parts) > 1
            and parts[-1][1:].endswith(".csv")
            and any(map(_HIDDEN_NAME.search, parts))
        )
        if sample := sorted(islice(hidden_paths, _MAX_FILES_IN_ERROR)):
            raise HiddenFilesError(
                f"rename or skip these files of {self.path}: {', '.join(sample)}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row of time, value, room, sensor and file_path per non-blank line."""
        return self._readings(
            spark, spark.read.schema(FILE_SCHEMA).options(**_READ_OPTIONS)
        )

    def stream(self, spark: SparkSession, files_per_batch: int = 100_000) -> DataFrame:
        """Return the same rows as ``read`` as a stream that picks up new files as they arrive."""
        reader = file_stream(spark, FILE_SCHEMA, files_per_batch)
        return self._readings(spark, reader.options(**_READ_OPTIONS))

    def _readings(self, spark: SparkSession, reader: Reader) -> DataFrame:
        self.refuse_hidden_files(spark)
        folder = urlsplit(get_qualified_uri(spark, self.path)).path.rstrip("/")
        uri = col("_metadata.file_path")
        line = col("line")
        relative_uri = substr(uri, instr(uri, f"{folder}/") + len(folder))
        line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
        file_path = self._file_path(col("uri"))
        fields = split_fields("line", 2)
        return (
            reader.format("text")
            .load(self.path)
            .select(line.alias("line"), relative_uri.alias("uri"))
            .filter(~is_blank("line"))
            .select(evaluate_once(file_path=file_path, fields=fields))
            .filter(is_sensor_file("file_path"))
            .select(
                parse_epoch(field("fields", 0)).alias("time"),
                parse_number(field("fields", 1)).alias("value"),
                room_from_path("file_path").alias("room"),
                sensor_of_file("file_path").alias("sensor"),
                "file_path",
            )
        )

    def _file_path(self, uri: Column) -> Column:
        """Decode a URI relative to this folder into a file path with a leading slash."""
        # A plus sign is literal in a URI, but url_decode would turn it into a space.
        decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
        return when(uri.contains("%"), decoded).otherwise(uri)


@dataclass(frozen=True)
class UnpackedFolder(SensorFolder):
    """A sensor folder populated from files delivered as a table of lines.

    Paths come from the data, so they are escaped on write to prevent path traversal and names that
    Spark would ignore or the file system would reject. They are unescaped on read.
    """

    skip_hidden: bool = True

    def unpack(self, lines: DataFrame) -> Self:
        """Write ``lines`` (file_path, line_no, line) out as files from the executors.

        Large files are split into chunks, so a task never holds more than one chunk at a time.
        Unpacking a file again produces the same chunks, so a stream does not ingest it twice.
        """
        spark = lines.sparkSession
        lines_per_chunk = get_or_init_number(
            spark, f"{self.path}/_pieces.json", lambda: _choose_chunk_size(lines)
        )
        # The reader strips one trailing carriage return, so double it to preserve the original.
        line = col("line")
        line = when(line.endswith("\r"), concat(line, lit("\r"))).otherwise(line)
        sorted_lines = sort_array(collect_list(struct("line_no", line.alias("line"))))[
            "line"
        ]
        chunk_index = floor((col("line_no") - 1) / lines_per_chunk)
        chunks = lines.groupBy("file_path", chunk_index.alias("piece")).agg(
            array_join(sorted_lines, "\n").cast("binary").alias("content")
        )
        chunks.foreachPartition(_make_chunk_writer(get_qualified_uri(spark, self.path)))
        return self

    def _file_path(self, uri: Column) -> Column:
        """Restore a file's original path. Most paths contain no escapes and skip decoding."""
        stored = substr(super()._file_path(uri), lit(2))
        unescaped = url_decode(regexp_replace(stored, _ESCAPE_PATTERN, ""))
        return when(uri.contains("%") | uri.contains("~"), unescaped).otherwise(stored)


def _choose_chunk_size(lines: DataFrame) -> int:
    """Return a chunk size, in lines, small enough that reading one huge file uses all cores."""
    target_size = lines.count() // (_FILES_PER_TASK * parallelism(lines.sparkSession))
    return max(MIN_LINES_PER_PIECE, min(MAX_LINES_PER_CHUNK, target_size))


def _make_chunk_writer(folder_uri: str) -> Callable[[Iterator[Row]], None]:
    """Build the chunk writer as a closure, so executors do not need this package installed."""
    arrow_uri = quote(re.sub(r"^s3[an]:", "s3:", folder_uri), safe="%/:@")

    def escape(name: str) -> str:
        name = quote(name, safe=" ").replace("~", "%7E")
        if name[:1] in ("", "_", "."):
            name = f"~{name}"
        if name.endswith("._COPYING_"):
            name = f"{name}~"
        # Split overlong names from the end to keep the file extension intact.
        ends = reversed(range(len(name), 0, -_MAX_NAME_LENGTH))
        return "+/~".join(name[max(0, end - _MAX_NAME_LENGTH) : end] for end in ends)

    def write_chunks(chunks: Iterator[Row]) -> None:
        fs, root = FileSystem.from_uri(arrow_uri)
        for file_path, chunk_index, content in chunks:
            parts = [escape(name) for name in file_path.split("/")]
            target = posixpath.join(
                root, f"~{chunk_index}" if chunk_index else "", *parts
            )
            parent = posixpath.dirname(target)
            # Write to a temp file and rename it, so failed or retried tasks expose no partial file.
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, compression=None) as file:
                # Readers strip one leading BOM, so add another if the content starts with one.
                file.write(BOM_UTF8 * content.startswith(BOM_UTF8) + content + b"\n")
            fs.move(temp_path, target)

    return write_chunks
