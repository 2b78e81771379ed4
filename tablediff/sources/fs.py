"""File-system steps of a job (existence checks, folders, renames, small text files).

They go through Hadoop's FileSystem API of the running session, so every path is resolved on
its own file system (local, HDFS, object stores) exactly as Spark's readers and writers do.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _path(spark: SparkSession, p: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, p: str) -> bool:
    fs, path = _path(spark, p)
    return bool(fs.exists(path))


def is_file(spark: SparkSession, p: str) -> bool:
    fs, path = _path(spark, p)
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isFile())


def mkdirs(spark: SparkSession, p: str) -> None:
    fs, path = _path(spark, p)
    fs.mkdirs(path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one step; fails if ``dst`` exists."""
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_names(spark: SparkSession, p: str) -> list[str]:
    fs, path = _path(spark, p)
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path)]


def file_states(spark: SparkSession, p: str) -> list[list]:
    """Path, size and modification time of every file under ``p``, in order of their paths."""
    fs, path = _path(spark, p)
    found, states = fs.listFiles(path, True), []
    while found.hasNext():
        f = found.next()
        states.append([f.getPath().toString(), f.getLen(), f.getModificationTime()])
    return sorted(states)


def write_text(spark: SparkSession, p: str, text: str) -> None:
    """Write a small text file (fails if it exists)."""
    fs, path = _path(spark, p)
    out = fs.create(path, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, p: str) -> str:
    fs, path = _path(spark, p)
    stream = fs.open(path)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [r.strip("/") for r in rest])


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, where jobs keep state that must outlive executors.

    It is read from ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``. A
    session running in local mode without one gets a new folder on the local disk, which
    every executor of a local session shares; on a cluster the setting is required, since
    only a shared file system survives the loss of a machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        import tempfile

        configured = tempfile.mkdtemp(prefix="tablediff-checkpoints-")
        log.warning("spark.checkpoint.dir is not set; using %s for this local session", configured)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's outputs next to the session's checkpoint folder.

    The checkpoint folder is the shared location the cluster names for job state, so outputs
    written here survive the loss of any executor.
    """
    base = os.path.dirname(checkpoint_folder(spark).rstrip("/"))
    folder = join(base, "tablediff-work", f"{purpose}-{uuid.uuid4().hex[:12]}")
    mkdirs(spark, folder)
    return folder
