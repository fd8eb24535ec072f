"""Checkpoints and working directories on shared storage, so intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shelfrank.config import SHUFFLE_CLEANUP_CONF, session_default
from shelfrank.sources.files import resolve_hadoop_path, create_unique_folder

_checkpoint_scopes: ContextVar[tuple[list["Checkpoint"], ...]] = ContextVar(
    "checkpoints by block, innermost first", default=()
)
_session_options_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without.

    It then gets a new temporary folder, which lasts as long as the Python process.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfrank-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_folder(spark: SparkSession) -> str:
    """Create an empty working directory for the output of a single run."""
    return create_unique_folder(spark, get_checkpoint_dir(spark), "work")


class Checkpoint:
    """An eager, reliable checkpoint that materializes a DataFrame and truncates its lineage.

    It is discarded when the enclosing ``temporary_checkpoints`` scope exits. Set ``keep`` for a scope's result
    to defer cleanup to the parent scope, if there is one. Upstream shuffle files are removed immediately.
    """

    def __init__(self, rows: DataFrame, keep: bool = False):
        get_checkpoint_dir(rows.sparkSession)
        with _session_options_lock, session_default(
            rows.sparkSession, SHUFFLE_CLEANUP_CONF, "true"
        ):
            rows = rows.select(
                "*"
            )  # Spark reads this config when a DataFrame is created
        self.rows = rows.checkpoint()
        if scopes := _checkpoint_scopes.get()[1 if keep else 0 :]:
            scopes[0].append(self)

    def discard(self) -> None:
        """Delete the checkpoint files. The DataFrame cannot be read afterwards."""
        checkpoint_path = self.rows._jdf.logicalPlan().rdd().getCheckpointFile().get()
        fs, hadoop_path = resolve_hadoop_path(self.rows.sparkSession, checkpoint_path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, keep: bool = False) -> DataFrame:
    """Create a ``Checkpoint`` and return its DataFrame."""
    return Checkpoint(rows, keep).rows


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Discard this scope's checkpoints on exit. Use for blocks or functions that write their results before then."""
    checkpoints = []
    token = _checkpoint_scopes.set((checkpoints, *_checkpoint_scopes.get()))
    try:
        yield
    finally:
        _checkpoint_scopes.reset(token)
        for checkpoint in checkpoints:
            checkpoint.discard()
