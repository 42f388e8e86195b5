"""Write pages to indexed WARC files and look them up by URL."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    lpad,
    make_valid_utf8,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from roomtide.llm.capture_index import BLOCK_ENTRIES, IndexReader, url_key, write_index
from roomtide.llm.gzip_members import Extent, MemberFolder, MemberWriter
from roomtide.llm.tasks import Rows, map_rows, workspace
from roomtide.llm.warc_records import Capture, format_record, parse_record
from roomtide.operators.skew import skew_aware_aggregate
from roomtide.session import parallelism
from roomtide.sources.storage import (
    get_qualified_uri,
    make_folder,
    read_record,
    write_record,
)

# Roll over to a new WARC file once the current one reaches this size.
TARGET_FILE_BYTES = 1 << 30

_MANIFEST = "manifest.json"
# A page's serial is its id. Null ids map to the minimum serial.
_LEAST_SERIAL = -(2**63)
_GREATEST_SERIAL = 2**63 - 1
_DIGEST_UPPER_BOUND = "~"
_EXTENT_SCHEMA = "file string, offset long, length long"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in upper-case base32, the WARC digest format."""
    hex_digest = sha1(payload)
    groups = [
        lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


@dataclass(frozen=True)
class WebArchive:
    """A directory of WARC files and their capture index. Executors access it through PyArrow."""

    uri: str
    index_parts: list[list]

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        block_entries: int = BLOCK_ENTRIES,
    ) -> "WebArchive":
        """Write one record for each row of ``page_id``, ``url`` and ``html``.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
        a response and the others are revisits; rows that tie for that id are all responses. A null
        id sorts lowest, null html is an empty payload, and a null or empty URL is written as
        ``about:blank``. Payloads are never truncated. Other columns are ignored, and empty input
        produces an empty archive. Records are timestamped with ``captured_at`` (default: now).

        The manifest is written last and references only files from successful tasks, so partial
        output from a lost executor or a failed run is never read. An archive is never overwritten.
        """
        spark = pages.sparkSession
        uri = get_qualified_uri(pages.sparkSession, path)
        if read_record(spark, f"{path}/{_MANIFEST}"):
            raise FileExistsError(f"{path} holds an archive already")
        make_folder(spark, path)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        schema = (
            f"url_key string, serial long, digest string, {_EXTENT_SCHEMA},"
            " original_key string, original_serial long"
        )
        with workspace(spark, "captures") as scratch:
            captures = _with_originals(pages, min_revisit_bytes)
            entries = scratch.add(
                map_rows(captures, partial(_write_records, uri, date), schema)
            )
            parts = write_index(entries, uri, block_entries)
        write_record(spark, f"{path}/{_MANIFEST}", {"index_parts": parts})
        return cls(uri, parts)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "WebArchive":
        if not (manifest := read_record(spark, f"{path}/{_MANIFEST}")):
            raise FileNotFoundError(f"{path} holds no complete archive")
        return cls(get_qualified_uri(spark, path), manifest["index_parts"])

    def fetch(self, requests: DataFrame, by_page_id: bool = False) -> DataFrame:
        """Return each capture whose URL key matches a requested ``url``, exactly once.

        With ``by_page_id``, captures must also match the request's ``page_id``. The result has
        ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``, all read from the
        records; a revisit resolves to the payload of its response. Reads for a hot URL are
        distributed across tasks by index block.
        """
        serial_bounds = (
            [_serial()] * 2
            if by_page_id
            else map(lit, (_LEAST_SERIAL, _GREATEST_SERIAL))
        )
        num_partitions = parallelism(requests.sparkSession)
        key_ranges = (
            requests.select(url_key(_url()), *serial_bounds)
            .toDF("url_key", "low", "high")
            .distinct()
            .repartitionByRange(num_partitions, "url_key", "low")
            .sortWithinPartitions("url_key", "low")
        )
        schema = f"url_key string, low long, high long, {_EXTENT_SCHEMA}"
        block_requests = (
            map_rows(key_ranges, self._find_blocks, schema)
            .repartition(num_partitions, "file", "offset")
            .sortWithinPartitions("file", "offset")
        )
        schema = "page_id long, url string, record_type string, refers_to long, payload binary"
        return map_rows(block_requests, self._read_records, schema)

    def _find_blocks(self, requests: Rows) -> Rows:
        index = IndexReader(MemberFolder(self.uri), self.index_parts)
        for request in requests:
            for block in index.blocks(*_entry_range(*request)):
                yield *request, *block

    def _read_records(self, requests: Rows) -> Rows:
        folder = MemberFolder(self.uri)
        index = IndexReader(folder, self.index_parts)
        for key, low, high, *block in requests:
            for entry in index.entries(Extent(*block), *_entry_range(key, low, high)):
                record = response = parse_record(folder.read(*entry.extent))
                if record.payload is None:
                    response = parse_record(
                        folder.read(*index.original_of(entry).extent)
                    )
                yield *record[:4], response.payload


def _url() -> Column:
    return make_valid_utf8("url")


def _serial() -> Column:
    return coalesce(col("page_id").cast("long"), lit(_LEAST_SERIAL))


def _entry_range(key: str, low: int, high: int) -> tuple[list, list]:
    return [key, low], [key, high, _DIGEST_UPPER_BOUND]


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one capture per page, linking each revisit to the page that stores its payload."""
    captures = pages.select(
        col("page_id").cast("long"),
        _serial().alias("serial"),
        _url().alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", payload_digest(col("payload")))
    latest = F.max(struct("serial", "url")).alias("latest")
    is_revisit = (col("serial") < col("latest.serial")) & (
        length("payload") >= min_revisit_bytes
    )
    return captures.join(
        skew_aware_aggregate(captures, ["digest"], latest), "digest"
    ).select(
        "page_id",
        "url",
        "payload",
        col("latest.url").alias("original_url"),
        url_key(col("url")).alias("url_key"),
        "serial",
        "digest",
        when(is_revisit, url_key(col("latest.url"))).alias("original_key"),
        when(is_revisit, col("latest.serial")).alias("original_serial"),
    )


def _write_records(uri: str, date: str, captures: Rows) -> Rows:
    """Write a partition's records and yield their index entries."""
    writer = None
    for page_id, url, payload, original_url, *index_fields in captures:
        key, serial, digest, original_key, original_id = index_fields
        original = (
            None if original_id is None else Capture(original_id, original_url, digest)
        )
        record = format_record(Capture(page_id, url, digest), date, payload, original)
        writer = writer or MemberWriter(MemberFolder(uri), "warc.gz")
        yield key, serial, digest, *writer.append(record), original_key, original_id
        if writer.size >= TARGET_FILE_BYTES:
            writer.finish()
            writer = None
    if writer:
        writer.finish()
