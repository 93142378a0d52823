"""Lines of archives that the regular import does not read.

``frame_skipped_entries`` reads the CSV entries that are not an archive's data
entry: those in folders, and those after the first top-level one.

``frame_truncated`` reads archives without their directory, which stands at
the end and is lost when an upload breaks off. It goes through the entries from
the first byte on, each behind its own header, up to the data entry:

* a whole entry gives all its lines, or none if its checksum does not match;
* of an entry that is cut off, the lines ended by LF count that can still be unpacked;
* an entry whose packed data is invalid, encrypted or of another method than
  deflate gives none, and neither does a file that does not start with an entry.

Both return the columns of ``lading.sources.archives.frame_archives``. A file is
read in pieces by one task, as there.
"""

from __future__ import annotations

import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lading.sources import archives as A

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAD_ENTRY = "bad_entry"
_PIECE = 1 << 20

# Of the zip format: an entry's header (signature, version, flags, method, time, date, checksum, packed size, size,
# lengths of name and extra fields), the signature of the sizes that may follow an entry, and flags.
_HEADER = "<4s5H3I2H"
_ENTRY, _SIZES_FOLLOW = b"PK\x03\x04", b"PK\x07\x08"
_ENCRYPTED, _SIZES_LATER, _UTF8_NAME = 1, 8, 0x800
_LONG_SIZE, _LONG_SIZES_FIELD = 0xFFFFFFFF, 1


def _skipped_entry_rows(row: dict, max_bytes: int) -> Iterator[dict]:
    try:
        zf = zipfile.ZipFile(A.file_source(row))
    except Exception:
        return
    found = [(n, i) for n, i in enumerate(zf.infolist(), start=1) if ".csv" in i.filename.rsplit("/", 1)[-1].lower()]
    data_entry = next((i for _, i in found if A.is_data_entry(i.filename)), None)
    if not any(i is not data_entry for _, i in found) or A.scan_file(row)[3] == A.BAD_ARCHIVE:
        return
    for n, info in found:
        if info is data_entry:
            continue
        same = {"path": row["path"], "entry": info.filename, "entry_no": n}
        try:
            with zf.open(info) as f:
                while f.read(_PIECE):
                    pass
        except Exception:
            yield {"error": BAD_ENTRY, **same}
            continue
        with zf.open(info) as f:
            for line in A.numbered_lines(f, max_bytes):
                yield line | same
        yield {"error": None, **same}


class _Entry:
    """One entry of a file that is read from front to back, standing behind its header."""

    def __init__(self, f, header: tuple, name: bytes, extra: bytes):
        _, _, self.flags, self.method, _, _, self.checksum, self.packed, size, _, _ = header
        self.f, self.start = f, f.tell()
        self.name = name.decode("utf-8" if self.flags & _UTF8_NAME else "cp437", errors="replace")
        self.long_sizes = False
        while len(extra) >= 4:
            field, length = struct.unpack_from("<2H", extra)
            if field == _LONG_SIZES_FIELD:
                self.long_sizes = True
                if self.packed == _LONG_SIZE:
                    at = 12 if size == _LONG_SIZE else 4
                    self.packed = int.from_bytes(extra[at:at + 8], "little")
            extra = extra[4 + length:]
        self.sizes_later = bool(self.flags & _SIZES_LATER)
        self.whole = self.valid = False

    def _packed(self) -> Iterator[bytes]:
        self.f.seek(self.start)
        left = None if self.sizes_later else self.packed
        while left != 0 and (piece := self.f.read(_PIECE if left is None else min(_PIECE, left))):
            left = None if left is None else left - len(piece)
            yield piece
        self.complete = left == 0

    def unpacked(self) -> Iterator[bytes]:
        """The entry's data in pieces; then ``whole`` and ``valid`` say whether it is all there and right."""
        self.whole, self.valid, found = False, True, 0
        if self.flags & _ENCRYPTED or self.method not in (0, 8) or (self.sizes_later and self.method == 0):
            self.valid = False
            return
        if self.method == 0:
            for piece in self._packed():
                found = zlib.crc32(piece, found)
                yield piece
            self.whole = self.complete
        else:
            stream = zlib.decompressobj(-zlib.MAX_WBITS)
            try:
                for piece in self._packed():
                    while piece and not stream.eof:
                        data = stream.decompress(piece, _PIECE)
                        piece = stream.unconsumed_tail
                        found = zlib.crc32(data, found)
                        yield data
                    if stream.eof:
                        break
                else:
                    # Output that was held back by the limit on a piece.
                    data = stream.flush()
                    found = zlib.crc32(data, found)
                    yield data
                    if self.complete and not stream.eof:
                        self.valid = False
            except zlib.error:
                self.valid = False
                return
            self.whole = stream.eof
            if self.whole and self.sizes_later:
                self._read_sizes(self.f.tell() - len(stream.unused_data))
        if self.whole and self.checksum is not None and found != self.checksum:
            self.valid = False

    def _read_sizes(self, at: int) -> None:
        self.f.seek(at)
        sizes = self.f.read(24)
        signed = 4 if sizes.startswith(_SIZES_FOLLOW) else 0
        checksum = sizes[signed:signed + 4]
        self.checksum = int.from_bytes(checksum, "little") if len(checksum) == 4 else None
        self.end = at + signed + 4 + (16 if self.long_sizes else 8)

    def skip(self) -> bool:
        """Go on to the next entry's header; False if this entry's end cannot be told."""
        if not self.sizes_later:
            self.f.seek(self.start + self.packed)
            return True
        for _ in self.unpacked():
            pass
        if self.whole:
            self.f.seek(self.end)
        return self.whole


def _first_data_entry(f) -> _Entry | None:
    while True:
        raw = f.read(struct.calcsize(_HEADER))
        if len(raw) < struct.calcsize(_HEADER) or not raw.startswith(_ENTRY):
            return None
        header = struct.unpack(_HEADER, raw)
        name, extra = f.read(header[-2]), f.read(header[-1])
        if len(name) < header[-2] or len(extra) < header[-1]:
            return None
        entry = _Entry(f, header, name, extra)
        if A.is_data_entry(entry.name):
            return entry
        if not entry.skip():
            return None


def _lines(pieces: Iterable[bytes], whole: bool) -> Iterator[bytes]:
    """The lines of an entry that comes in ``pieces``; the last one counts without LF only if the entry is ``whole``."""
    begun: list[bytes] = []
    for piece in pieces:
        first, *others = piece.split(b"\n")
        begun.append(first)
        for other in others:
            yield b"".join(begun)
            begun = [other]
    if whole and any(begun):
        yield b"".join(begun)


def _truncated_rows(row: dict, max_bytes: int) -> Iterator[dict]:
    with A.file_source(row) as f:
        entry = _first_data_entry(f)
        if entry is not None:
            # Unpacked once to check it and once to read it, so that no entry has to be held.
            for _ in entry.unpacked():
                pass
        usable = entry is not None and entry.valid
        same = {"path": row["path"], "entry": entry.name if usable else None}
        if usable:
            for line in A.numbered_lines(_lines(entry.unpacked(), entry.whole), max_bytes):
                yield line | same
        yield {"error": None if usable else A.BAD_ARCHIVE, **same}


def _framed(files: DataFrame, rows, fields: list[T.StructField]) -> DataFrame:
    schema = T.StructType(A.FRAME_FIELDS + fields)
    arrow = to_arrow_schema(schema)
    return A.archive_columns(files).mapInArrow(lambda it: A.framed_batches(it, rows, arrow), schema)


def frame_skipped_entries(files: DataFrame, max_bytes: int = 256) -> DataFrame:
    """Numbered lines of every CSV entry but the data entry, with ``entry_no``, and one status row per such entry.

    Unreadable archives give no rows; a damaged entry gives only its status, ``bad_entry``.
    """
    return _framed(files, lambda row: _skipped_entry_rows(row, max_bytes), [T.StructField("entry_no", T.IntegerType())])


def frame_truncated(files: DataFrame, max_bytes: int = 256) -> DataFrame:
    """Numbered lines of what is left of each file's data entry, and one status row per file.

    The status is ``bad_archive`` where nothing can be used.
    """
    return _framed(files, lambda row: _truncated_rows(row, max_bytes), [])
