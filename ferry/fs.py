"""File-system metadata calls through Hadoop's FileSystem API.

These run on the Spark driver and touch only names and small marker files, so
they work the same on a local disk, HDFS or an object store.  Row data never
passes through here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


_HANDLES: dict = {}


def _fs_and_path(spark: SparkSession, path: str):
    """File system, Hadoop path and JVM view for ``path``.

    Looking up a JVM class through py4j costs several round trips, so the
    Path class and each file system are resolved once per session.
    """
    sc = spark.sparkContext
    key = id(sc)
    h = _HANDLES.get(key)
    if h is None:
        jvm = sc._jvm
        h = {"jvm": jvm, "Path": jvm.org.apache.hadoop.fs.Path, "conf": sc._jsc.hadoopConfiguration(), "fs": {}}
        _HANDLES.clear()
        _HANDLES[key] = h
    jpath = h["Path"](path)
    scheme = path.split(":", 1)[0] if ":" in path.split("/", 1)[0] else ""
    fs = h["fs"].get(scheme)
    if fs is None:
        fs = jpath.getFileSystem(h["conf"])
        h["fs"][scheme] = fs
    return fs, jpath, h["jvm"]


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath, _ = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> list[dict]:
    """Files under ``path`` as dicts of path, name, size and modification time."""
    fs, jpath, _ = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, recursive)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        out.append({"path": p.toString(), "name": p.getName(), "size": int(st.getLen()),
                    "modified_ms": int(st.getModificationTime())})
    return out


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath, _ = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().toString() for st in fs.listStatus(jpath) if st.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename within one file system; the parent of ``dst`` is created first."""
    fs, jsrc, _ = _fs_and_path(spark, src)
    _, jdst, _ = _fs_and_path(spark, dst)
    parent = jdst.getParent()
    made = _HANDLES[id(spark.sparkContext)].setdefault("dirs", set())
    if parent.toString() not in made:
        fs.mkdirs(parent)
        made.add(parent.toString())
    return bool(fs.rename(jsrc, jdst))


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small UTF-8 file (markers, manifests) atomically: a uniquely
    named temporary file is renamed into place.  An existing file at
    ``path`` is kept and False returned."""
    fs, jpath, _ = _fs_and_path(spark, path)
    if fs.exists(jpath):
        return False
    _, tmp, _ = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.mkdirs(jpath.getParent())
    done = bool(fs.rename(tmp, jpath))
    if not done:
        fs.delete(tmp, False)  # the temporary file made just above
    return done


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath, jvm = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
