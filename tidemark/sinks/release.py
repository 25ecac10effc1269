"""Releases: several outputs that readers see together or not at all.

A release is written to a folder of its own. Only when all of it is there does one
small file, ``CURRENT``, change to name that folder. The change is a rename, so
readers find the release before or the new one, also if a job fails on the way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _file_context(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    name = hadoop.Path(path)
    return hadoop, name, hadoop.FileContext.getFileContext(
        name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri(), spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, target: str, write: Callable[[str], None]) -> str:
    """Call ``write`` with a new folder under ``target``, then make that folder the current release; returns it.

    Earlier releases stay, so that readers can finish.
    """
    name = f"release-{uuid.uuid4().hex}"
    write(f"{target}/{name}")
    hadoop, passing, files = _file_context(spark, f"{target}/{name}.current")
    jvm = spark.sparkContext._jvm
    stream = passing.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(passing)
    stream.write(bytearray(name.encode()))
    stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = jvm.java.lang.Enum.valueOf(hadoop.Options.Rename.OVERWRITE.getClass(), "OVERWRITE")
    files.rename(passing, hadoop.Path(f"{target}/CURRENT"), options)
    return f"{target}/{name}"


def current_release(spark: SparkSession, target: str) -> str:
    """The folder of the current release under ``target``."""
    return f"{target}/{spark.read.text(f'{target}/CURRENT').first()[0]}"
