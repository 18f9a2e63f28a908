"""Run-length encoding of a table's part list, which keeps metadata small as writes accumulate."""

from collections.abc import Collection, Iterable
from typing import NamedTuple

# Number of most recent writes per table that keep their own id ranges, for incremental readers.
_RECENT_WRITES = 16


class BucketPart(NamedTuple):
    """The directory created by one write in one bucket, with ids from ``low`` to ``high``."""

    bucket: int
    write: int
    low: int
    high: int

    @property
    def folder(self) -> str:
        """The part's path relative to its table."""
        return f"{get_write_folder(self.write)}/indexer_bucket={self.bucket}"


def get_write_folder(write_id: int) -> str:
    """Return the directory that holds the parts of one write, relative to its table."""
    return f"indexer_write={write_id}"


def encode_runs(parts: Collection[BucketPart]) -> list[list[int]]:
    """Encode parts as [bucket, first write, last write, low, high], merging only older writes."""
    cutoff = max((part.write for part in parts), default=0) - _RECENT_WRITES
    runs: list[list[int]] = []
    for bucket, write_id, low, high in sorted(parts):
        if (
            runs
            and write_id <= cutoff
            and (runs[-1][0], runs[-1][2]) == (bucket, write_id - 1)
        ):
            runs[-1][2:] = write_id, min(low, runs[-1][3]), max(high, runs[-1][4])
        else:
            runs.append([bucket, write_id, write_id, low, high])
    return runs


def decode_runs(runs: Iterable[list[int]]) -> list[BucketPart]:
    """Expand runs into parts, each with the id range of its run."""
    return [
        BucketPart(bucket, write_id, low, high)
        for bucket, first_write, last_write, low, high in runs
        for write_id in range(first_write, last_write + 1)
    ]
