"""Read the lines of a compressed log piece by piece, however it is cut."""

from __future__ import annotations

from collections.abc import Iterator

import zstandard

from trajlake.functions.zstd_frames import Torn, frame_end

#: Decoded bytes looked at together.
READ_BYTES = 1 << 20


class LineReader:
    """Takes a log's bytes in pieces of any size and gives its lines as soon as their frames are complete.

    It holds the compressed bytes of one frame and an unfinished line, never
    the log. Nothing from the first torn or corrupt frame on is read.
    """

    def __init__(self) -> None:
        self.held, self.over = bytearray(), False
        self.frame_no = self.line_no = self.line_frame = 0
        self.line = bytearray()

    def feed(self, data: bytes) -> Iterator[tuple[int, int, bytes]]:
        """``(frame_no, line_no, line)`` of each line that ends; ``frame_no`` is where it begins."""
        if self.over:
            return
        self.held += data
        while self.held:
            try:
                with memoryview(self.held) as view:
                    end = frame_end(view, 0)
                yield from self._decode(bytes(self.held[:end]))
            except Torn:
                return
            except (ValueError, zstandard.ZstdError):
                self.over = True
                self.held.clear()
                return
            del self.held[:end]
            self.frame_no += 1

    def _decode(self, frame: bytes) -> Iterator[tuple[int, int, bytes]]:
        reader = zstandard.ZstdDecompressor().stream_reader(frame)
        while piece := reader.read(READ_BYTES):
            *ends, rest = piece.split(b"\n")
            for end in ends:
                if not self.line:
                    self.line_frame = self.frame_no
                yield self.line_frame, self.line_no, bytes(self.line) + end
                self.line_no += 1
                self.line.clear()
            if rest and not self.line:
                self.line_frame = self.frame_no
            self.line += rest

    def finish(self) -> Iterator[tuple[int, int, bytes]]:
        """The last line, if no line end follows it."""
        if self.line:
            yield self.line_frame, self.line_no, bytes(self.line)
