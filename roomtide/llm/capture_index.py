"""A two-level index mapping URLs to web archive records.

Entries are sorted by a SURT-style key with the host labels reversed, so a site's pages are adjacent,
and stored in compressed blocks. A sparse block index holds each block's first and last sort key. A
lookup takes a binary search of the block index, one range read, and a binary search of the block.

Each task sorts one key range and writes one part file: its blocks, followed by their block index.
Tasks load only a few block indexes at a time, and only the list of parts is held centrally.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    when,
)

from roomtide.llm.gzip_members import Extent, MemberFolder, MemberWriter
from roomtide.llm.tasks import Batches, iter_rows, map_batches
from roomtide.session import parallelism

BLOCK_ENTRIES = 1000

# Entries are ordered by (url_key, serial, digest).
_entry_sort_key = itemgetter(slice(3))
_URL_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[0-9]*)?([^#]*)"
_DEFAULT_PORTS = ("http:80", "https:443")


class IndexEntry(NamedTuple):
    """The index entry for one archive record.

    ``serial`` distinguishes captures of the same URL. Only revisits set the ``original_*`` fields.
    """

    url_key: str
    serial: int
    digest: str
    file: str
    offset: int
    length: int
    original_key: str | None
    original_serial: int | None

    @property
    def extent(self) -> Extent:
        return Extent(self.file, self.offset, self.length)


def url_key(url: Column) -> Column:
    """Build a SURT-style key: ``https://www.Example.com/a?b#c`` becomes ``com,example)/a?b``.

    Drops the scheme, user info, leading ``www.``, default port and fragment. Non-URL strings are
    returned unchanged, and null maps to the empty string.
    """
    scheme, host, port, path_and_query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = split(regexp_replace(lower(host), r"^www\.", ""), r"\.")
    normalized_port = when(
        concat(lower(scheme), port).isin(*_DEFAULT_PORTS), ""
    ).otherwise(port)
    path = regexp_replace(path_and_query, "^/?", ")/")
    key = concat(array_join(reverse(host_labels), ","), normalized_port, path)
    return when(url.rlike(_URL_PATTERN), key).otherwise(coalesce(url, lit("")))


def write_index(
    entries: DataFrame, uri: str, block_entries: int = BLOCK_ENTRIES
) -> list[list]:
    """Write ``entries`` and return each part's first and last sort keys and block index extent."""

    def write_partition(batches: Batches):
        writer, block_index = None, []
        for block in batched(iter_rows(batches), block_entries):
            writer = writer or MemberWriter(MemberFolder(uri), "index.gz")
            extent = writer.append(json.dumps(block).encode())
            block_index.append(
                [_entry_sort_key(block[0]), _entry_sort_key(block[-1]), extent]
            )
        if writer:
            extent = writer.append(json.dumps(block_index).encode())
            writer.finish()
            yield {
                "part": [json.dumps([block_index[0][0], block_index[-1][1], extent])]
            }

    entries = entries.select(*IndexEntry._fields)
    partitioned_df = entries.repartitionByRange(
        parallelism(entries.sparkSession), *entries.columns
    )
    parts_df = map_batches(
        partitioned_df.sortWithinPartitions(*entries.columns),
        write_partition,
        "part string",
    )
    return sorted(json.loads(row.part) for row in parts_df.collect())


class IndexReader:
    """A per-task index reader. Range bounds are lists compared against entry sort keys."""

    def __init__(self, folder: MemberFolder, parts: list[list]):
        def read_json(*extent) -> list[list]:
            return json.loads(folder.read(*extent))

        self._parts = parts
        self._directory = lru_cache(maxsize=8)(read_json)
        self._block = lru_cache(maxsize=16)(read_json)

    def blocks(self, low: list, high: list) -> Iterator[Extent]:
        """Yield the extents of blocks whose key ranges overlap ``[low, high]``."""
        for index_extent in _find_overlapping_extents(self._parts, low, high):
            yield from _find_overlapping_extents(
                self._directory(*index_extent), low, high
            )

    def entries(self, block: Extent, low: list, high: list) -> Iterator[IndexEntry]:
        entries = self._block(*block)
        start = bisect_left(entries, low, key=_entry_sort_key)
        return map(
            IndexEntry._make,
            entries[start : bisect_right(entries, high, key=_entry_sort_key)],
        )

    def original_of(self, revisit: IndexEntry) -> IndexEntry:
        sort_key = [revisit.original_key, revisit.original_serial, revisit.digest]
        for block in self.blocks(sort_key, sort_key):
            for entry in self.entries(block, sort_key, sort_key):
                return entry
        raise LookupError(f"the index lacks the response that {revisit} refers to")


def _find_overlapping_extents(
    sparse_index: list[list], low: list, high: list
) -> Iterator[Extent]:
    start = bisect_left(sparse_index, low, key=itemgetter(1))
    stop = bisect_right(sparse_index, high, key=itemgetter(0))
    return (Extent(*extent) for *_, extent in sparse_index[start:stop])
