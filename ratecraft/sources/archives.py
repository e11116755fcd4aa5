"""Zip export archives as DataFrames of archive status rows and member lines.

The input is a DataFrame with one archive per row: ``path``,
``modified_at`` and ``content`` (the zip bytes) - the shape of an archive
table, and of ``spark.read.format("binaryFile")`` once ``modificationTime``
is renamed (see ``binary_files``).  Unpacking is the one step Spark has no
operator for, so it runs in ``mapInPandas``: each task opens its own
archives with ``zipfile`` and emits plain rows in one pass; everything after
that (parsing, counting, joining) is DataFrame code.

``unpack_archives`` emits, per archive, one ``kind = 'archive'`` status row
and one ``kind = 'line'`` row per line of the selected members.  An archive
is readable only when it opens and every member reads whole (each member's
CRC is checked); unreadable archives give a status row and no lines.  Members
are decompressed as streams, once to check them and once to emit their lines,
so a task holds the zip bytes and one chunk of lines however large a member is.
Archives are spread over tasks by path before unpacking, so large exports
unpack in parallel.  Modification times pass through Python as epoch
microseconds: local times would be ambiguous in the repeated autumn hour.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines per emitted pandas chunk, to bound task memory on large members.
CHUNK_LINES = 50_000
#: Bytes decompressed at a time while a member is checked.
READ_BYTES = 1 << 20

UNPACKED_SCHEMA = ("kind string, path string, modified_at bigint, readable boolean, "
                   "n_members int, has_catalogue boolean, error string, member string, "
                   "line_no bigint, line string")
_COLUMNS = ["kind", "path", "modified_at", "readable", "n_members", "has_catalogue", "error",
            "member", "line_no", "line"]
CATALOGUE_MEMBER = "movies.dat"
RATINGS_MEMBER = "ratings.dat"


def checked_members(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """Members by name, the last of equal names; raises when one doesn't read whole."""
    for info in archive.infolist():
        with archive.open(info) as member:
            while member.read(READ_BYTES):
                pass
    return {info.filename: info for info in archive.infolist()}


def line_chunks(member: io.BufferedIOBase, size: int = CHUNK_LINES) -> Iterator[list[str]]:
    """UTF-8 lines in lists of ``size``; only '\\n' ends a line, so a CR before it stays."""
    text = io.TextIOWrapper(member, "utf-8", errors="replace", newline="\n")
    while lines := [line.removesuffix("\n") for line in itertools.islice(text, size)]:
        yield lines


def _status_row(path, modified_at, readable, n_members=None, has_catalogue=None,
                error=None) -> pd.DataFrame:
    return pd.DataFrame([("archive", path, modified_at, readable, n_members, has_catalogue, error,
                          None, None, None)], columns=_COLUMNS)


def _unpacker(members: Sequence[str]):
    wanted = set(members)

    def read(path, modified_at, content) -> Iterator[pd.DataFrame]:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            found = checked_members(archive)
        except Exception as exc:  # whatever a damaged file raises is its status
            yield _status_row(path, modified_at, False, error=f"{type(exc).__name__}: {exc}")
            return
        yield _status_row(path, modified_at, True, len(found),
                          any(posixpath.basename(n) == CATALOGUE_MEMBER for n in found))
        for name, info in found.items():
            if posixpath.basename(name) not in wanted:
                continue
            first = 1
            with archive.open(info) as member:
                for lines in line_chunks(member):
                    yield pd.DataFrame({
                        "kind": "line", "path": path, "modified_at": modified_at,
                        "readable": None, "n_members": None, "has_catalogue": None,
                        "error": None, "member": name,
                        "line_no": range(first, first + len(lines)), "line": lines,
                    }, columns=_COLUMNS)
                    first += len(lines)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in zip(pdf["path"], pdf["modified_at"], pdf["content"]):
                yield from read(*row)
    return unpack


def spread_archives(archives: DataFrame) -> DataFrame:
    """Hash-distribute archives by path over as many tasks as the cluster has cores."""
    return archives.repartition(archives.sparkSession.sparkContext.defaultParallelism, "path")


def unpack_archives(archives: DataFrame,
                    members: Sequence[str] = (RATINGS_MEMBER, CATALOGUE_MEMBER)) -> DataFrame:
    """Status rows and member lines (base name in ``members``) of every archive."""
    rows = spread_archives(archives.select(
        "path", F.unix_micros("modified_at").alias("modified_at"), "content"))
    unpacked = rows.mapInPandas(_unpacker(members), UNPACKED_SCHEMA)
    return unpacked.withColumn("modified_at", F.timestamp_micros("modified_at"))


def archive_status(unpacked: DataFrame) -> DataFrame:
    """One row per archive: readable, member count, catalogue present, error text."""
    return unpacked.where(F.col("kind") == "archive").select(
        "path", "modified_at", "readable", "n_members", "has_catalogue", "error")


def member_lines(unpacked: DataFrame, member: str = RATINGS_MEMBER) -> DataFrame:
    """Lines of members whose base name is ``member``: path, member, line_no, line."""
    base = F.element_at(F.split(F.col("member"), "/"), -1)
    return unpacked.where((F.col("kind") == "line") & (base == member)).select(
        "path", "modified_at", "member", "line_no", "line")


def binary_files(spark: SparkSession, paths) -> DataFrame:
    """Zip files on storage as archive rows (``path, modified_at, length, content``)."""
    return (spark.read.format("binaryFile").load(paths)
            .select("path", F.col("modificationTime").alias("modified_at"), "length", "content"))
