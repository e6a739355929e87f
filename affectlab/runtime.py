"""Session-level helpers: where jobs may write, and file-system access through Hadoop.

Jobs that store results or cut lineage write below the shared folder that the
cluster names in ``spark.checkpoint.dir``. Every run takes a new sub-folder, so a
job never has to delete anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session without a configured folder: take a fresh one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable with the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd-checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/affectlab/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder to its final name, which must be free."""
    fs, hsource = _fs_and_path(spark, source)
    _, htarget = _fs_and_path(spark, target)
    fs.mkdirs(htarget.getParent())
    if fs.exists(htarget) or not fs.rename(hsource, htarget):
        raise FileExistsError(f"cannot move {source} to {target}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of data files directly inside ``path`` that end with ``suffix``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        str(st.getPath().getName())
        for st in fs.listStatus(hpath)
        if st.isFile() and str(st.getPath().getName()).endswith(suffix)
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a marker or manifest) through the Hadoop file system."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def materialize(df):
    """Compute ``df`` once and cut its lineage (reliable checkpoint in the shared folder).

    Used for an intermediate table that several branches of a job read, so that the
    expensive work above it runs once and a lost executor does not recompute it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Folders this process created through ``claim_new_folder``; only these may be replaced.
_CREATED_HERE: set[str] = set()


def claim_new_folder(spark: SparkSession, path: str) -> bool:
    """Record ``path`` as made by this run if it does not exist yet.

    Returns True when the folder may be (re)written with replacement: it is new, or this
    process created it earlier in the same run. A folder that already existed and was
    not created here is never replaced.
    """
    key = path.rstrip("/")
    if key in _CREATED_HERE:
        return True
    if path_exists(spark, key):
        return False
    _CREATED_HERE.add(key)
    return True
