"""Batch range and partition metadata parsed from a table's folder names."""

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping
from typing import NamedTuple

# Spark's placeholder for a null value in a partition path.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BATCH_PATH_PATTERN = re.compile(
    r"(?:_rewritten/rewrite=(\d+)/)?batch=(\d+)(?:-(\d+))?/?(.*)"
)


class Progress(NamedTuple):
    """The high-water mark of a consumed source. Positions increase monotonically per source."""

    source: str
    position: int

    def is_within(self, committed: Mapping[str, int]) -> bool:
        return self.source in committed and committed[self.source] >= self.position


class Folder(NamedTuple):
    """One ``partition`` of batches ``first`` through ``last``; ``rewrite`` is 0 for appends."""

    first: int
    last: int
    rewrite: int
    partition: str
    name: str

    @classmethod
    def named(cls, name: str) -> "Folder":
        rewrite, first, last, partition = _BATCH_PATH_PATTERN.fullmatch(name).groups()
        return cls(int(first), int(last or first), int(rewrite or 0), partition, name)

    @property
    def values(self) -> dict[str, str | None]:
        """The partition values by column, e.g. ``{"a": "1", "b": "2"}`` for ``a=1/b=2``."""
        pairs = (
            segment.split("=", 1) for segment in self.partition.split("/") if segment
        )
        return {
            column: None if value == NULL_PARTITION else value
            for column, value in pairs
        }

    @property
    def month(self) -> int:
        """The ``event_month`` partition value, or 0 for rows with a null timestamp."""
        return int(self.values["event_month"] or 0)


class TableSnapshot(NamedTuple):
    """A point-in-time view of a table's data folders and consumed source positions."""

    folders: list[Folder]
    last_batch: int
    last_rewrite: int
    progress: Mapping[str, int]

    def in_months(self, months: Container[int]) -> list[Folder]:
        return [folder for folder in self.folders if folder.month in months]

    def after(self, batch_id: int) -> list[Folder] | None:
        """Return the folders of all later batches, or None if any were merged with earlier ones."""
        newer = [folder for folder in self.folders if folder.last > batch_id]
        return (
            None
            if batch_id and any(folder.first <= batch_id for folder in newer)
            else newer
        )


def exclude_superseded_folders(folders: Iterable[Folder]) -> list[Folder]:
    """Return the folders not superseded by a later rewrite of their partition, oldest first."""
    rewrites_by_partition = defaultdict(list)
    active_folders = []
    for folder in sorted(folders, key=lambda folder: -folder.rewrite):
        rewrites = rewrites_by_partition[folder.partition]
        if not any(
            other.first <= folder.first and folder.last <= other.last
            for other in rewrites
        ):
            active_folders.append(folder)
            if folder.rewrite:
                rewrites.append(folder)
    return sorted(active_folders)
