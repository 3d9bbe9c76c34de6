"""Where jobs keep durable intermediate output, checkpoints and written tables.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session with no such setting gets a fresh scratch folder
(as in tests); on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for durable job output (see the module docstring)."""
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="yearcast-")
        sc.setCheckpointDir(path)
        return (sc.getCheckpointDir() or path).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running yearcast jobs")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/yearcast/{name}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """The folder of job ``name`` over the locations ``inputs``, the same for every run, so a rerun replaces its output."""
    key = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:32]
    return f"{shared_dir(spark)}/yearcast/{name}/{key}"


def feed_dir(spark: SparkSession, name: str, feed: str, *settled: str) -> str:
    """The folder in which job ``name`` goes on with a feed of files that grows.

    A manifest beside the job's output and checkpoint lists the files that its runs found.  While those are as they
    were, the job keeps its folder, and its checkpoint leads it to the new files alone.  If one of them was changed or removed,
    or if any file of the ``settled`` inputs differs, results would rest on data that is gone: the job starts anew in the
    next folder.
    """
    base = job_dir(spark, name, feed, *settled)
    found = {(path, False): state for path, state in _files(spark, feed).items()}
    found |= {(path, True): state for location in settled for path, state in _files(spark, location).items()}
    runs = sorted(f for f in _folders(spark, base) if f.rpartition("/")[2].startswith("run-"))
    number, known = len(runs), {}
    if runs:
        manifests = finished_folders(spark, f"{runs[-1]}/manifest")
        if manifests:
            known = {(r["path"], r["settled"]): (r["length"], r["modified"]) for r in spark.read.parquet(manifests[-1]).collect()}
        fixed = {key for key in known.keys() | found.keys() if key[1]}
        if known and all(found.get(key) == known.get(key) for key in known.keys() | fixed):
            number -= 1
        else:
            known = {}
    folder = f"{base}/run-{number:06d}"
    if found != known or not found:
        rows = [(path, is_settled, *state) for (path, is_settled), state in found.items()]
        listed = spark.createDataFrame(rows, "path string, settled boolean, length bigint, modified bigint")
        listed.write.parquet(next_folder(spark, f"{folder}/manifest"))
    return folder


def _files(spark: SparkSession, location: str) -> dict[str, tuple[int, int]]:
    """Length and modification time of every data file at ``location``."""
    fs, path = _file_system(spark, location)
    files, found = {}, fs.listFiles(path, True)
    while found.hasNext():
        f = found.next()
        if not f.getPath().getName().startswith(("_", ".")):
            files[f.getPath().toString()] = (f.getLen(), f.getModificationTime())
    return files


def _file_system(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` in name order; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    fs, root = _file_system(spark, path)
    return sorted(f"{path}/{s.getPath().getName()}" for s in fs.listStatus(root) if s.isDirectory())


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose write was committed, in name order."""
    return [f for f in _folders(spark, path) if path_exists(spark, f"{f}/_SUCCESS")]


def next_folder(spark: SparkSession, path: str) -> str:
    """A new numbered folder under ``path``, after all that were begun there."""
    begun = _folders(spark, path)
    return f"{path}/{int(begun[-1].rpartition('/')[2]) + 1 if begun else 0:06d}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has written itself."""
    fs, folder = _file_system(spark, path)
    fs.delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))
