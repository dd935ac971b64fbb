"""Listing and probing folders through Hadoop's FileSystem API.

Works for every filesystem the cluster is configured for (HDFS, object
stores, local disk), not just the machine running the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def modification_time(spark: SparkSession, path: str) -> int:
    """Latest modification time (ms) of ``path`` or, for a folder, of its direct children."""
    fs, p = _fs(spark, path)
    st = fs.getFileStatus(p)
    if st.isFile():
        return int(st.getModificationTime())
    return max([int(st.getModificationTime())] + [int(c.getModificationTime()) for c in fs.listStatus(p)])


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (from filesystem metadata; no data is read)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    _, p = _fs(spark, path)
    return p.getParent().toString(), p.getName()




def list_files(spark: SparkSession, path: str, dirs: bool = False) -> list[str]:
    """Names of the files (or, with ``dirs``, folders) directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if bool(st.isDirectory()) == dirs]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically rename a file this job wrote; fails if ``dst`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it exists)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
