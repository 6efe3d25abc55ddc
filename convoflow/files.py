"""Small files and folders on whatever file system Spark uses for a path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    system, place = _located(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(place)) if system.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    system, place = _located(spark, path)
    stream = system.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears under its name only when it is whole."""
    system, place = _located(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(place.getParent(), f".{place.getName()}.draft")
    stream = system.create(draft, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if system.exists(place) or not system.rename(draft, place):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made."""
    system, place = _located(spark, path)
    system.delete(place, True)
