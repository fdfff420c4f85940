"""Intermediate tables, kept in the cluster's shared checkpoint folder so that they outlive any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession

from coilwatch.storage.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, str] = {}
# By thread, the folders of the scopes that are open.
_step_folders: dict[int, list[str]] = {}


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path that every executor can reach. It lasts until the application, or a `scratch_scope`, ends."""
    shared = get_checkpoint_dir(spark)
    if shared not in _run_folders:
        _run_folders[shared] = TemporaryFolder(spark, shared, "coilwatch").path
    folders = _step_folders.get(get_ident()) or [_run_folders[shared]]
    return f"{folders[-1]}/{purpose}-{uuid.uuid4().hex[:12]}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. Only a local session may fall back on this machine's temporary folder."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
    )


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute the frame once into a scratch table, which later passes read column by column."""
    return _write_and_reload(frame, scratch_path(frame.sparkSession, purpose))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """What this thread materializes inside the block is removed when the block ends."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "coilwatch")
    _step_folders.setdefault(get_ident(), []).append(folder.path)
    try:
        yield
    finally:
        _step_folders[get_ident()].pop()
        folder.remove()


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a step from frame to frame that materializes much on its way: keep its result, and remove the rest."""

    @wraps(step)
    def run(frame: DataFrame, *arguments, **settings) -> DataFrame:
        kept = scratch_path(frame.sparkSession, step.__name__)
        with scratch_scope(frame.sparkSession):
            return _write_and_reload(step(frame, *arguments, **settings), kept)

    return run


class WorkingTable:
    """A scratch table for loops and streams. Writing a new version cuts its lineage and frees the one before."""

    def __init__(self, frame: DataFrame):
        self._folder: TemporaryFolder | None = None
        self.replace(frame)

    def replace(self, frame: DataFrame) -> None:
        folder = TemporaryFolder(
            frame.sparkSession,
            get_checkpoint_dir(frame.sparkSession),
            "coilwatch-working",
        )
        self.frame = _write_and_reload(frame, f"{folder.path}/rows")
        self.close()
        self._folder = folder

    def close(self) -> None:
        if self._folder:
            self._folder.remove()


class Workspace:
    """Scratch tables that are needed only inside a `with` block, and are removed when it ends.

    Inside the block Spark also drops an action's shuffle files as soon as it is over, so a job of many steps needs
    the disk of its largest step and not of all. What must outlive the block goes through `materialize`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame, TemporaryFolder]] = []

    def __enter__(self) -> "Workspace":
        self._cleanup_before = self._spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_) -> None:
        if self._cleanup_before != "true":
            self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, self._cleanup_before)
        self.release(*(table for table, _ in self._tables))

    def table(self, frame: DataFrame, purpose: str) -> DataFrame:
        folder = TemporaryFolder(
            self._spark, get_checkpoint_dir(self._spark), f"coilwatch-{purpose}"
        )
        stored = _write_and_reload(frame, f"{folder.path}/rows", compression="zstd")
        self._tables.append((stored, folder))
        return stored

    def release(self, *tables: DataFrame) -> None:
        """Remove tables early. Frames that are not tables of this workspace are left alone."""
        used_up = set(map(id, tables))
        for table, folder in self._tables:
            if id(table) in used_up:
                folder.remove()
        self._tables = [entry for entry in self._tables if id(entry[0]) not in used_up]


def _write_and_reload(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
