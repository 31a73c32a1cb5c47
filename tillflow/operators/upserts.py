"""Merge-on-read upserts whose write cost scales with the batch size, not the table size."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from tillflow.sources.batches import Folder, TableSnapshot, Progress
from tillflow.sources.table import Table

COMPACTION_INTERVAL = 16


def first_per(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order``.

    Uses an aggregate instead of a window to handle key skew: each task partially aggregates its
    rows before the shuffle, so a frequent key costs no more than any other.
    """
    return _pick(rows, keys, min_by, order)


def last_per(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order``. See :func:`first_per`."""
    return _pick(rows, keys, max_by, order)


class KeyedTable:
    """A table deduplicated on ``keys``, keeping the row that ``pick`` selects by ``order``.

    Each batch is deduplicated and appended without reading the table, and the stored versions are
    merged on read. Writes are therefore idempotent and independent of arrival order. New batches
    are compacted into one every ``fold_every`` batches; :meth:`fold` runs a full compaction.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        order: Sequence[str],
        pick: Callable[..., DataFrame] = last_per,
        fold_every: int | None = COMPACTION_INTERVAL,
    ):
        self.table = table
        self._keys = keys
        self._order = order
        self._pick = pick
        self._fold_every = fold_every

    def add(self, rows: DataFrame, progress: Progress | None = None) -> None:
        batch_id = self.table.append(
            self._pick(rows, self._keys, self._order), progress
        )
        if self._fold_every and batch_id % self._fold_every == 0:
            snapshot = self.table.listing()
            # If a concurrent scheduled compaction commits first, there is nothing left to do.
            with suppress(FileExistsError):
                self._fold(
                    snapshot,
                    [folder for folder in snapshot.folders if not folder.rewrite],
                )

    def read(self, folders: Iterable[Folder] | None = None) -> DataFrame:
        versions_df = self.table.read(folders)
        return self._pick(versions_df, self._keys, self._order).select(
            versions_df.columns
        )

    def fold(self, through_batch: int | None = None) -> None:
        """Compact all batches, or those up to ``through_batch``, keeping one row per key."""
        snapshot = self.table.listing()
        max_batch = snapshot.last_batch if through_batch is None else through_batch
        self._fold(
            snapshot,
            [folder for folder in snapshot.folders if folder.last <= max_batch],
        )

    def _fold(self, snapshot: TableSnapshot, folders: list[Folder]) -> None:
        if len({folder.first for folder in folders}) > 1:
            self.table.replace(snapshot, folders, self.read(folders))


def _pick(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order: Sequence[str | Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    deduped_df = rows.groupBy(*keys).agg(
        agg_func(values, struct(*order)).alias("picked")
    )
    return deduped_df.select(*keys, "picked.*")
