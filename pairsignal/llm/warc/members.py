"""Stream a gzipped archive while tracking the current member's offset, so reading can resume after corrupt data."""

import io
import re
import zlib
from contextlib import suppress
from typing import BinaryIO

from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 15


class GzipMemberReader(io.RawIOBase):
    """Decompress consecutive gzip members from offset ``start``. ``member_start`` is the current member's offset."""

    def __init__(self, file: BinaryIO, start: int) -> None:
        self.member_start = file.seek(start)
        self._file = file
        self._held = b""
        self._inflater = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            compressed = self._held or self._file.read(_READ_BYTES)
            if self._inflater is None or self._inflater.eof:
                if not compressed:
                    return 0
                self.member_start, self._inflater = self._file.tell() - len(
                    compressed
                ), zlib.decompressobj(GZIP_WBITS)
            data = self._inflater.decompress(compressed, len(buffer))
            self._held = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if not (compressed or data or self._inflater.eof):
                raise EOFError("the archive ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


def find_member_offset(file: BinaryIO, start: int, prefix: bytes) -> int | None:
    """Return the offset of the first gzip member at or after ``start`` whose content begins with ``prefix``, if any."""
    file.seek(start)
    while window := file.read(2 * _READ_BYTES):
        for match in re.finditer(GZIP_MAGIC, window[: _READ_BYTES + len(GZIP_MAGIC)]):
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(GZIP_WBITS).decompress(
                        window[match.start() :], len(prefix)
                    )
                    == prefix
                ):
                    return start + match.start()
        start = file.seek(start + min(_READ_BYTES, len(window)))
    return None
