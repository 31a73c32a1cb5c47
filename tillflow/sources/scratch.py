"""Scratch directories on shared cluster storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources import catalog
from tillflow.sources.files import FileSystem

Stage = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the folder that ``spark.checkpoint.dir`` names.

    A local session without that setting gets a temporary folder. On a cluster such a folder would
    not be visible to the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_scratch_database(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Create a database at a :func:`new_scratch_path` and return its name and location."""
    location = new_scratch_path(spark, prefix)
    database = location.rpartition("/")[2].replace("-", "_")
    catalog.create_database(spark, database, location)
    return database, location


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back.

    Unlike caching, this survives executor loss, truncates the lineage, and yields only as many
    partitions as the data size requires.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose output is deleted when the context exits."""
    staging_dir = new_scratch_path(spark, "staged")
    counter = count()
    try:
        yield lambda rows: _write_and_read(rows, f"{staging_dir}/{next(counter)}")
    finally:
        FileSystem(spark, staging_dir).remove_own(staging_dir)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily materialize a single DataFrame using :func:`staging`."""
    with staging(rows.sparkSession) as stage:
        yield stage(rows)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
