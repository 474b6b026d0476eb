"""Files and folders through the Hadoop API, so that local disks, HDFS and object stores work alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def path_exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return bool(files.exists(located))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``, from the file system's own records."""
    files, located = _located(spark, path)
    return int(files.getContentSummary(located).getLength())


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file, such as the marker of a finished stage."""
    files, located = _located(spark, path)
    stream = files.create(located, True)
    stream.write(text.encode())
    stream.close()


def read_note(spark: SparkSession, path: str) -> str:
    files, located = _located(spark, path)
    stream = files.open(located)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text
