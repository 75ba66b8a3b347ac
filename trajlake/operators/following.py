"""What to ship of a log that grows while it is watched, poll by poll.

All that is kept of a log between polls is where shipping stands and the bytes
past the shipped offset. Shipped bytes are never looked at again.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from trajlake.functions.zstd_frames import frames_of
from trajlake.operators.frames import MAX_DELAY_MS, SEGMENT_BYTES
from trajlake.operators.observations import DORMANT_AFTER_MS

#: Bytes after the start of a corrupt part that show what is wrong with it.
FAULT_BYTES = 8


@dataclass
class FollowedLog:
    size: int = 0
    mtime_ns: int | None = None
    changed_ms: int | None = None
    seen_ms: int | None = None
    shipped: int = 0
    pending_ms: int | None = None
    conflicted: bool = False
    #: End of each shipped segment, and the poll that shipped it.
    cuts: list[tuple[int, int]] = field(default_factory=list)
    tail: bytes = field(default=b"", repr=False)

    def poll(
        self, at_ms: int, kept: int, content: bytes, mtime_ns: int,
        segment_bytes: int = SEGMENT_BYTES, max_delay_ms: int = MAX_DELAY_MS, dormant_after_ms: int = DORMANT_AFTER_MS,
    ) -> tuple[list[tuple[int, bytes]], bool]:
        """Apply a poll that found the first ``kept`` bytes followed by ``content``.

        Returned are the segments to ship now, each with its first offset, and
        whether the log is dormant.
        """
        kept = min(kept, self.size)
        size = kept + len(content)
        if (size, mtime_ns) != (self.size, self.mtime_ns) or self.changed_ms is None:
            self.changed_ms = at_ms
        self.size, self.mtime_ns, self.seen_ms = size, mtime_ns, at_ms
        dormant = at_ms - self.changed_ms >= dormant_after_ms
        self.conflicted = self.conflicted or size < self.shipped
        if self.conflicted:
            self.tail = b""
            return [], dormant
        if kept <= self.shipped:
            self.tail = content[self.shipped - kept :]
        elif kept - self.shipped <= len(self.tail):
            self.tail = self.tail[: kept - self.shipped] + content
        # Else the tail was cut off after a fault that is still there.

        ends = []
        for _, end, state, error in frames_of(self.tail):
            if state == "corrupt":
                self.tail = self.tail[: int(error.rsplit(" ", 1)[1]) + FAULT_BYTES]
                return [], dormant
            if end is not None:
                ends.append(end)
        if not ends:
            self.pending_ms = None
            return [], dormant
        self.pending_ms = at_ms if self.pending_ms is None else self.pending_ms
        segments, start = [], 0
        for end in ends:
            if end - start >= segment_bytes or end == ends[-1] and (dormant or at_ms - self.pending_ms >= max_delay_ms):
                segments.append((self.shipped + start, self.tail[start:end]))
                start = end
        self.cuts += [(first + len(data), at_ms) for first, data in segments]
        self.shipped, self.tail = self.shipped + start, self.tail[start:]
        if start == ends[-1]:
            self.pending_ms = None
        return segments, dormant

    def marks(self) -> dict:
        """All but the tail, as JSON can hold it."""
        return {k: v for k, v in asdict(self).items() if k != "tail"}
