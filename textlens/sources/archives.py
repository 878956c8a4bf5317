"""Unpack ZIP archives with many tasks, each member once.

An archive's directory says where its members lie.  One task reads it and cuts
the archive into its members, still packed; the members are then dealt to
other tasks by their size and unpacked there.  So an archive of any number of
members keeps the whole cluster busy, and no task holds the text of more than
one member beside what it is writing.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.session import new_work_path, ship_package

#: Upper bound of packed or unpacked bytes in one batch, beyond a single member.
BATCH_BYTES = 64 * 1024 * 1024

PACKED = ("archive long, archive_id long, corpus string, url string, opened boolean, members int, "
          "member string, method int, size long, crc long, packed binary")
UNPACKED = "archive long, archive_id long, corpus string, url string, opened boolean, members int, member string, sound boolean, content binary"


def is_top_level_text_name(name: str) -> bool:
    """Whether an archive member or folder file is a document: a visible ``.txt`` at the top."""
    return name.endswith(".txt") and "/" not in name and not name.startswith(".")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows whose last field is binary, cut by size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def packed_members(content: bytes) -> list[tuple[str, int, int, int, bytes]]:
    """Name, method, unpacked size, checksum and packed bytes of every text member.

    Raises an error if the archive's directory or a member's header is damaged
    or a member is encrypted.  The members' data is not looked at.
    """
    archive, found = zipfile.ZipFile(io.BytesIO(content)), []
    for info in archive.infolist():
        if info.is_dir() or not is_top_level_text_name(info.filename):
            continue
        archive.open(info).close()      # checks the member's header
        if info.compress_type in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            name, extra = struct.unpack_from("<HH", content, info.header_offset + 26)
            start = info.header_offset + 30 + name + extra
            method, packed = info.compress_type, content[start:start + info.compress_size]
        else:                           # rare methods are unpacked right here
            method, packed = zipfile.ZIP_STORED, archive.read(info)
        found.append((info.filename, method, info.file_size, info.CRC, packed))
    return found


def unpacked(method: int, size: int, crc: int, packed: bytes) -> bytes | None:
    """The bytes of one member; None if they are damaged."""
    if method == zipfile.ZIP_DEFLATED:
        try:
            # One byte more than promised shows a member that is too long.
            packed = zlib.decompressobj(-zlib.MAX_WBITS).decompress(packed, size + 1)
        except zlib.error:
            return None
    return packed if len(packed) == size and zlib.crc32(packed) == crc else None


def _read_directories(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for i in range(batch.num_rows):
                *names, content = (column[i].as_py() for column in batch.columns)
                try:
                    members = packed_members(content)
                except Exception:       # whatever a damaged archive makes the reader raise
                    yield (*names, False, 0, None, None, None, None, None)
                    continue
                yield (*names, True, len(members), None, None, None, None, None)
                for member in members:
                    yield (*names, True, len(members), *member)

    return _batches(rows(), schema)


def _unpack(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for i in range(batch.num_rows):
                *names, member, method, size, crc, packed = (column[i].as_py() for column in batch.columns)
                content = None if member is None else unpacked(method, size, crc, packed)
                yield (*names, member, member is None or content is not None, content)

    return _batches(rows(), schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def stored_members(archives: DataFrame) -> DataFrame:
    """Every archive's members, unpacked once and stored under the shared work folder.

    Each archive has a row without a member, which says whether it could be
    ``opened`` and how many ``members`` it has; ``sound`` is false for members
    with damaged data.
    """
    spark = archives.sparkSession
    ship_package(spark)
    names = ["archive_id", "corpus", "url"]
    packed_schema, unpacked_schema = _arrow(PACKED), _arrow(UNPACKED)
    packed = (archives.select(F.xxhash64(*names, "content").alias("archive"), *names, "content")
              .mapInArrow(lambda batches: _read_directories(batches, packed_schema), PACKED))
    path = new_work_path(spark, "archive_members")
    (packed.hint("rebalance").mapInArrow(lambda batches: _unpack(batches, unpacked_schema), UNPACKED)
     .write.parquet(path))
    return spark.read.schema(UNPACKED).parquet(path)


def archive_entries(archives: DataFrame) -> DataFrame:
    """One row for every top-level ``.txt`` member of each archive, with its bytes.

    An archive that cannot be opened, or has a damaged text member, gives one
    row with ``readable`` false and no member: it has no partial documents.  A
    readable archive without text members gives one row with ``readable`` true
    and no member, so every archive is accounted for.
    Columns: archive_id, corpus, url, readable, member, content.
    """
    entries = stored_members(archives)
    damaged = entries.where(~F.col("sound")).select("archive", F.lit(True).alias("damaged")).distinct()
    readable = F.col("opened") & F.col("damaged").isNull()
    given = F.when(F.col("member").isNull(), ~readable | (F.col("members") == 0)).otherwise(readable)
    return (entries.join(damaged, "archive", "left").where(given)
            .select("archive_id", "corpus", "url", readable.alias("readable"), "member", "content"))
