"""Helpers for small control files and data file headers on any file system Spark is configured for."""

from __future__ import annotations

import hashlib
import json
import re
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path that other sessions can use."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a record to a JSON file."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON record, returning an empty dict if the file is missing or partially written."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def get_input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))


def fingerprint_input_files(df: DataFrame) -> str | None:
    """Hash the path, size and modification time of all input files of ``df``. Return None if there are none."""
    digest = hashlib.sha256()
    paths = get_input_files(df)
    for path in paths:
        fs, hadoop_path = get_hadoop_fs_and_path(df.sparkSession, path)
        status = fs.getFileStatus(hadoop_path)
        digest.update(
            f"{path} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest() if paths else None


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of a text file, or an empty string. The file may be compressed."""
    (fs, hadoop_path), jvm = get_hadoop_fs_and_path(spark, path), spark._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    with closing(
        jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    ) as reader:
        return next(filter(str.strip, iter(reader.readLine, None)), "").removeprefix(
            "\ufeff"
        )


def parquet_columns(spark: SparkSession, path: str) -> set[str]:
    """Return a Parquet file's footer columns (nested ones as ``outer.inner``) and the partition columns in its path."""
    (fs, hadoop_path), parquet = (
        get_hadoop_fs_and_path(spark, path),
        spark._jvm.org.apache.parquet.hadoop,
    )
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        descriptors = reader.getFileMetaData().getSchema().getColumns().toString()
    data_cols = (
        field_path.replace(", ", ".")
        for field_path in re.findall(r"\[([^][]+)\]", descriptors)
    )
    return {*data_cols, *re.findall(r"/(\w+)=", path)}


def get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, for which PySpark has no wrapper."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
