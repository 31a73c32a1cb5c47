"""Tables of plain Parquet or JSON folders, one per batch, that Spark reads, writes and prunes.

::

    batch=7/event_month=202503/                          an appended batch
    _rewritten/rewrite=1/batch=1-7/event_month=202503/   that month of batches 1 to 7, rewritten

Each write is staged in a hidden folder and committed by an atomic rename. It includes a progress
marker that records how far the input was consumed, which makes replaying a batch idempotent.
Rewritten partitions are stored outside the tree that a plain reader scans, so no reader sees
duplicates. Committed data is never overwritten or deleted: :meth:`Table.replaced_paths` lists the
paths that an operator can clean up.

Requires a file system with atomic directory renames. Only one job should append to a table at a
time.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace
from pyspark.sql.types import StructField, StructType

from tillflow.sources.batches import (
    Folder,
    TableSnapshot,
    Progress,
    exclude_superseded_folders,
)
from tillflow.sources.catalog import CatalogView
from tillflow.sources.files import FileSystem
from tillflow.sources.layouts import Layout, identifier, empty_dataframe

_BATCH_PREFIX = "batch="
_REWRITE_PREFIX = "_rewritten/rewrite="
_PROGRESS_FILE = "_progress.json"
_NAMES = "_names"


class FolderSize(NamedTuple):
    files: int
    bytes: int


class Table:
    """A file-based table at ``location``. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, location: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._files = FileSystem(spark, str(location))
        self.location = self._files.absolute(str(location))
        self._contents: dict[str, list[Folder]] = {}
        self._last_appended = 0
        self._catalog_names: dict[str, CatalogView] = {}

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def listing(self) -> TableSnapshot:
        """Return the current snapshot of the table."""
        rewrites = self._writes(_REWRITE_PREFIX)
        batches = self._writes(_BATCH_PREFIX)
        folders = chain(*rewrites.values(), *batches.values())
        last_batch = max(batches, default=0)
        last_rewrite = max(rewrites, default=0)
        rewrite_progress = self._marker(_REWRITE_PREFIX, last_rewrite).items()
        progress = _merge_progress(
            self._marker(_BATCH_PREFIX, last_batch), rewrite_progress
        )
        return TableSnapshot(
            exclude_superseded_folders(folders), last_batch, last_rewrite, progress
        )

    def reached(self, source: str) -> int | None:
        """Return the position in ``source`` committed by appends, without listing the table."""
        return self._marker(_BATCH_PREFIX, self._find_last_batch()).get(source)

    def read(
        self,
        folders: Iterable[Folder] | None = None,
        extra: Sequence[StructField] = (),
        *,
        with_batch: bool = False,
    ) -> DataFrame:
        """Read the table, or only the given ``folders``, as of the time of the call.

        ``extra`` columns are null for files that lack them. ``with_batch`` adds a ``first_batch``
        column with the first batch ID of each row's folder.
        """
        folders = list(self.listing().folders if folders is None else folders)
        columns = [identifier(column.name) for column in (*self.layout.schema, *extra)]
        if with_batch:
            columns.append("bigint(substring_index(batch, '-', 1)) AS first_batch")
        schema = StructType([*self.layout.schema, *extra]).add("batch", "string")
        scans = []
        for base_path, is_rewritten in (
            (self.location, False),
            (self.path("_rewritten"), True),
        ):
            if paths := [
                self.path(f.name) for f in folders if bool(f.rewrite) == is_rewritten
            ]:
                reader = self.spark.read.schema(schema).option("basePath", base_path)
                scans.append(reader.load(paths, self.layout.file_format))
        scans = scans or [empty_dataframe(self.spark, schema)]
        return reduce(DataFrame.union, (scan.selectExpr(*columns) for scan in scans))

    def added_columns(
        self, folders: Iterable[Folder] | None = None
    ) -> list[StructField]:
        """Discover the ``extra`` columns that writers have added, using Parquet schema merging."""
        files = self.read(folders).inputFiles() if self.layout.may_grow else []
        if not files:
            return []
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        merged_schema = reader.parquet(*map(unquote, files)).schema
        return [
            column
            for column in merged_schema
            if column.name not in self.layout.schema.names
        ]

    def sizes(self, folders: Iterable[Folder]) -> dict[Folder, FolderSize]:
        """Return the file count and total bytes of each non-empty folder in ``folders``."""
        folders_by_path = {self.path(folder.name): folder for folder in folders}
        if not folders_by_path:
            return {}
        files_df = self.spark.read.load(
            list(folders_by_path), "binaryFile", recursiveFileLookup=True
        )
        by_parent = files_df.groupBy(regexp_replace("path", "/[^/]*$", ""))
        totals = by_parent.agg(F.count("*"), F.sum("length")).collect()
        return {
            folders_by_path[path]: FolderSize(count, size)
            for path, count, size in totals
        }

    def append(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        *,
        after: TableSnapshot | None = None,
        extra: Sequence[StructField] = (),
    ) -> int:
        """Append a batch unless ``progress`` is already committed, and return the latest batch ID.

        If ``rows`` were derived from this table, pass the snapshot that was read as ``after``.
        ``FileExistsError`` is then raised if another batch has been appended since that snapshot.
        """
        last_batch = after.last_batch if after else self._find_last_batch()
        committed = self._marker(_BATCH_PREFIX, last_batch)
        if not (progress and progress.is_within(committed)):
            with self._draft(rows, self.layout, extra) as staging_dir:
                while not self._finish(
                    staging_dir,
                    f"{_BATCH_PREFIX}{last_batch + 1}",
                    committed,
                    [progress],
                ):
                    last_batch = self._find_last_batch()
                    committed = self._marker(_BATCH_PREFIX, last_batch)
                    if after or (progress and progress.is_within(committed)):
                        raise FileExistsError(
                            f"another job has appended to {self.location}"
                        )
            last_batch += 1
        self._last_appended = last_batch
        for view in self._names_in_catalog():
            if view.last_batch == last_batch - 1 and not self._has(
                _REWRITE_PREFIX, view.last_rewrite + 1
            ):
                view.add_batch(
                    last_batch, self._folders_in(f"{_BATCH_PREFIX}{last_batch}"), extra
                )
            else:
                view.show(self.listing(), self.added_columns())
        return last_batch

    def replace(
        self,
        snapshot: TableSnapshot,
        folders: Collection[Folder],
        rows: DataFrame,
        *progress: Progress,
        extra: Sequence[StructField] = (),
        rebalance: bool = False,
    ) -> None:
        """Atomically replace the given ``folders`` of ``snapshot`` with ``rows``.

        In each affected partition, ``folders`` must include every batch within their overall batch
        range. Concurrently appended batches are preserved. If another job has rewritten the table
        since ``snapshot``, ``FileExistsError`` is raised and nothing changes.
        """
        first_batch = min((folder.first for folder in folders), default=0)
        batch_range = f"{_BATCH_PREFIX}{first_batch}-{max((folder.last for folder in folders), default=0)}"
        layout = replace(self.layout, rebalance=True) if rebalance else self.layout
        with self._draft(rows, layout, extra, f"/{batch_range}") as staging_dir:
            written_paths = self._files.glob(
                f"{staging_dir}/{batch_range}{self._levels}"
            )
            expected_paths = {
                f"{staging_dir}/{batch_range}/{folder.partition}".rstrip("/")
                for folder in folders
            }
            for empty_path in expected_paths.difference(written_paths):
                self._files.write_text(f"{empty_path}/_EMPTY", "")
            name = f"{_REWRITE_PREFIX}{snapshot.last_rewrite + 1}"
            if not self._finish(staging_dir, name, snapshot.progress, progress):
                raise FileExistsError(f"another job has rewritten {self.location}")
        for name in self._names_in_catalog():
            name.show(self.listing(), self.added_columns())

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the entire contents of the table with ``rows``."""
        snapshot = self.listing()
        self.replace(snapshot, snapshot.folders, rows)

    def declare(self, database: str, name: str) -> None:
        """Register the table in the Spark catalog. Later writes from any job keep it in sync."""
        self._catalog_name(f"{database}.{name}").show(
            self.listing(), self.added_columns()
        )
        if not self._files.exists(
            marker_path := self.path(f"{_NAMES}/{database}.{name}")
        ):
            self._files.write_text(marker_path, "")

    @property
    def is_declared(self) -> bool:
        return bool(self._names_in_catalog())

    def replaced_paths(self) -> list[str]:
        """Return the files and folders on disk that are no longer part of the table."""
        commits_by_prefix = {
            prefix: self._writes(prefix) for prefix in (_REWRITE_PREFIX, _BATCH_PREFIX)
        }
        active_folders = set(self.listing().folders)
        paths = []
        for prefix, commits in commits_by_prefix.items():
            latest_id = max(commits, default=0)
            for commit_id, folders in sorted(commits.items()):
                # Keep the latest batch and rewrite folders for their IDs and progress markers.
                if commit_id < latest_id and active_folders.isdisjoint(folders):
                    paths.append(self.path(f"{prefix}{commit_id}"))
                    continue
                for folder in sorted(set(folders) - active_folders):
                    path = self.path(folder.name)
                    paths += (
                        [path]
                        if folder.partition
                        else self._files.glob(f"{path}/part-*")
                    )
        return paths

    @property
    def _levels(self) -> str:
        return "/*=*" * len(self.layout.partition_by)

    def _glob(self, pattern: str) -> list[str]:
        return [
            path[len(self.location) + 1 :]
            for path in self._files.glob(self.path(pattern))
        ]

    def _has(self, prefix: str, commit_id: int) -> bool:
        return self._files.exists(self.path(f"{prefix}{commit_id}"))

    def _folders_in(self, commit_glob: str) -> list[Folder]:
        range_glob = (
            f"/{_BATCH_PREFIX}*" if commit_glob.startswith(_REWRITE_PREFIX) else ""
        )
        return [
            Folder.named(name)
            for name in self._glob(commit_glob + range_glob + self._levels)
        ]

    def _writes(self, prefix: str) -> dict[int, list[Folder]]:
        """Map each batch or rewrite ID to its folders. Each commit is listed once and cached."""
        names = self._glob(f"{prefix}*")
        uncached = {name: [] for name in names if name not in self._contents}
        for pattern in (
            [f"{prefix}*"] if len(uncached) == len(names) > 1 else list(uncached)
        ):
            for folder in self._folders_in(pattern):
                uncached.setdefault(
                    f"{prefix}{folder.rewrite or folder.first}", []
                ).append(folder)
        self._contents.update(uncached)
        return {int(name.removeprefix(prefix)): self._contents[name] for name in names}

    def _find_last_batch(self) -> int:
        names = [] if self._last_appended else self._glob(f"{_BATCH_PREFIX}*")
        last_batch = max(
            (int(name.removeprefix(_BATCH_PREFIX)) for name in names),
            default=self._last_appended,
        )
        while self._has(_BATCH_PREFIX, last_batch + 1):
            last_batch += 1
        return last_batch

    def _marker(self, prefix: str, commit_id: int) -> dict[str, int]:
        path = self.path(f"{prefix}{commit_id}/{_PROGRESS_FILE}")
        return json.loads(self._files.read_text(path)) if commit_id else {}

    @contextmanager
    def _draft(
        self,
        rows: DataFrame,
        layout: Layout,
        extra: Sequence[StructField],
        subpath: str = "",
    ) -> Iterator[str]:
        """Stage ``rows`` in a hidden folder and yield its path. Delete it on exit if uncommitted."""
        staging_dir = self.path(f"_draft-{uuid.uuid4().hex}")
        try:
            writer = layout.arrange(rows, extra).write.partitionBy(*layout.partition_by)
            writer.save(staging_dir + subpath, layout.file_format)
            yield staging_dir
        finally:
            self._files.remove_own(staging_dir)

    def _finish(
        self,
        staging_dir: str,
        name: str,
        committed: Mapping[str, int],
        progress: Iterable[Progress | None],
    ) -> bool:
        marker_path = f"{staging_dir}/{_PROGRESS_FILE}"
        self._files.write_text(
            marker_path, json.dumps(_merge_progress(committed, filter(None, progress)))
        )
        is_renamed = self._files.move_if_absent(staging_dir, self.path(name))
        if not is_renamed:
            self._files.remove_own(marker_path)
        return is_renamed

    def _catalog_name(self, name: str) -> CatalogView:
        if name not in self._catalog_names:
            self._catalog_names[name] = CatalogView(
                self.spark, name, self.location, self.layout
            )
        return self._catalog_names[name]

    def _names_in_catalog(self) -> list[CatalogView]:
        views = (
            self._catalog_name(marker.partition("/")[2])
            for marker in self._glob(f"{_NAMES}/*")
        )
        return [view for view in views if view.exists()]


def publish(
    rows: DataFrame, location: str, partition_by: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and return the stored data.

    Intended for reports and other full-refresh tables, which take their schema from ``rows``.
    """
    partition_by = dict(partition_by or {})
    output_df = rows.withColumns(
        {name: expr(sql) for name, sql in partition_by.items()}
    )
    columns = ", ".join(
        f"{identifier(name)} {dtype}" for name, dtype in output_df.dtypes
    )
    table = Table(rows.sparkSession, location, Layout(columns, partition_by))
    table.overwrite(rows)
    return table.read().select(rows.columns)


def open_table_for_listing(spark: SparkSession, location: str) -> Table:
    """Open a table for listing but not reading, inferring its partition depth from folder names."""
    fs, depth = FileSystem(spark, location), 0
    while fs.glob(
        f"{location}/{{{_BATCH_PREFIX}*,{_REWRITE_PREFIX}*/*}}" + "/*=*" * (depth + 1)
    ):
        depth += 1
    return Table(spark, location, Layout("", {f"level_{n}": "" for n in range(depth)}))


def _merge_progress(
    committed: Mapping[str, int], updates: Iterable[tuple[str, int]]
) -> dict[str, int]:
    return {
        **committed,
        **{
            source: max(position, committed.get(source, position))
            for source, position in updates
        },
    }
