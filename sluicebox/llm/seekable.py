"""Zstandard seekable format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard decoder can read the file sequentially. Decoders that parse the seek table get random access to frames.
"""

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class FrameWriter:
    def __init__(self, file: BinaryIO, level: int):
        self.file = file
        self.compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self.entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Append ``content`` as one compressed frame and return the frame index."""
        frame = self.compressor.compress(content)
        self.file.write(frame)
        self.entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self.entries) - 1

    def write_seek_table(self) -> None:
        seek_table = b"".join(self.entries) + struct.pack(
            _FOOTER, len(self.entries), 0, _SEEKABLE_MAGIC
        )
        self.file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    def __init__(self, file: BinaryIO):
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        file.seek(-footer_size, io.SEEK_END)
        self.frames, flags, magic = struct.unpack(_FOOTER, file.read(footer_size))
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table")
        table_size = self.frames * struct.calcsize(_ENTRY)
        file.seek(-footer_size - table_size, io.SEEK_END)
        self.bounds = [
            0,
            *accumulate(
                size for size, _ in struct.iter_unpack(_ENTRY, file.read(table_size))
            ),
        ]

    def read(self, frame_index: int) -> bytes:
        self.file.seek(self.bounds[frame_index])
        return self.decompressor.decompress(
            self.file.read(self.bounds[frame_index + 1] - self.bounds[frame_index])
        )
