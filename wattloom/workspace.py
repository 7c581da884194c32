"""Shared storage for intermediate tables, and file system helpers for resumable jobs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context
from itertools import compress

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SCOPE: ContextVar[ExitStack] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return the job's output folder: ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/wattloom/{job}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, scoped: bool = True) -> str:
    """Create a uniquely named scratch folder under the shared folder.

    If ``scoped`` is true and a scope is active, it is deleted when that scope exits; otherwise on application exit.
    """
    folder = ensure_folder(spark, resolve_output_folder(spark, None, "scratch"))
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not scoped or (scope := _SCOPE.get(None)) is None:
        file_system.deleteOnExit(path)
    else:
        scope.callback(file_system.delete, path, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so they don't accumulate in a long-running application."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def stage(rows: DataFrame, scoped: bool = True) -> DataFrame:
    """Materialise ``rows`` to shared storage and read them back, so the result survives executor loss."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, scoped)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def iterate_until_done(
    initial_state: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Repeatedly apply ``step`` to its own staged result until it returns None, then return the final state.

    Each iteration's scratch data is deleted once the next one finishes, so lineage and storage stay bounded.
    """
    state = stage(initial_state)
    previous_scope = ExitStack()
    while True:
        with previous_scope, ExitStack() as scope:
            context = copy_context()
            context.run(_SCOPE.set, scope)
            if (next_state := context.run(step, state)) is None:
                return stage(state)
            state, previous_scope = context.run(stage, next_state), scope.pop_all()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def find_existing_paths(
    spark: SparkSession, root: str, patterns: Sequence[str]
) -> list[str]:
    """Return the full glob paths under ``root`` that have a match. Literal names need no directory listing."""
    (file_system, _), to_hadoop_path = (
        _resolve_hadoop_path(spark, root),
        spark._jvm.org.apache.hadoop.fs.Path,
    )
    paths = [f"{root}/{pattern}" for pattern in patterns]
    with ThreadPoolExecutor(min(len(paths) // 100 + 1, 32)) as pool:
        return list(
            compress(
                paths,
                pool.map(
                    lambda path: bool(file_system.globStatus(to_hadoop_path(path))),
                    paths,
                ),
            )
        )


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the OS path of a location on a local or mounted disk, or None for any other file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def touch(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create or overwrite a small marker file, creating parent folders as needed."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as file:
        file.write(content)


def is_nonempty_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).getLen() > 0


def run_once(spark: SparkSession, marker: str, action: Callable[[], object]) -> None:
    """Run ``action`` unless the ``marker`` file exists, and write the marker on success."""
    if not exists(spark, marker):
        action()
        touch(spark, marker)


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it is missing, so that it can be read as an empty table."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return folder


def list_path_numbers(spark: SparkSession, pattern: str) -> set[int]:
    """Return the integers matched by the last ``*`` of the glob pattern in existing file or folder paths."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    number_regex = re.compile(rf"(-?[0-9]+){re.escape(pattern.rpartition('*')[2])}\Z")
    return {
        int(number_regex.search(status.getPath().toString())[1])
        for status in file_system.globStatus(path) or ()
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
