"""A small stored value that several processes may change, one at a time.

Each change is a new file with the next number. Storage lets only one writer create a
file of a given name, so of two who saw the same value one fails, and nobody overwrites
a change unseen. The store must create files exclusively, as HDFS and local disks do.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from tablewright.sources.sinks import _fs


class ChangedMeanwhile(ValueError):
    """Another process changed the value first; nothing was written."""


def read_pointer(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """The number of the latest change, and the value; 0 and an empty one if there is none."""
    fs, path = _fs(spark, folder)
    names = sorted((str(s.getPath().getName()) for s in fs.listStatus(path)), reverse=True) if fs.exists(path) else []
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
    for name in names:
        stream = fs.open(_fs(spark, f"{folder}/{name}")[1])
        content = text.toString(stream, "UTF-8")
        stream.close()
        # A change is published once its file is complete; a writer that died has changed nothing.
        if content.endswith("\n"):
            return int(names[0]), json.loads(content)
    return int(names[0]) if names else 0, {}


def move_pointer(spark: SparkSession, folder: str, seen: int, value: dict) -> int:
    """Store a new value if no change came after number ``seen``; return the number of this one."""
    fs, path = _fs(spark, f"{folder}/{seen + 1:010d}")
    try:
        out = fs.create(path, False)
    except Exception as error:
        if fs.exists(path):
            raise ChangedMeanwhile(f"{folder} was changed by another session") from error
        raise
    out.write(bytearray((json.dumps(value) + "\n").encode()))
    out.close()
    return seen + 1
