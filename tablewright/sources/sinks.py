"""Writers: saved datasets as versioned Snappy Parquet, and CSV export.

A saved dataset is a folder of versions. Saving writes a complete new version
folder, then publishes it by creating an empty marker file named after it;
readers take the newest marked version. A reader that is still scanning an older
version is never disturbed, and a save that dies midway publishes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.expressions import double_text
from tablewright.operators.rows import with_position
from tablewright.schema import col, data_fields

MARKERS = "_versions"
#: Folders of the versions that this process saved. Only these may be removed later.
written_versions: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def latest_version(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, f"{path.rstrip('/')}/{MARKERS}")
    if not fs.exists(p):
        return None
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
    return names[-1] if names else None


def save_table(df: DataFrame, path: str, mode: str = "replace") -> str:
    """Save ``df`` as a new version of the dataset at ``path`` and publish it.

    ``mode='create'`` refuses a path that already exists (first ingest);
    ``mode='replace'`` adds a version that replaces the current one for new
    readers. Returns the folder of the written version.
    """
    spark = df.sparkSession
    if mode not in ("create", "replace"):
        raise ValueError("mode must be 'create' or 'replace'")
    if mode == "create" and path_exists(spark, path):
        raise ValueError(f"dataset {path!r} already exists")
    version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{version}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(target)
    written_versions.add(target)
    fs, marker = _fs(spark, f"{path.rstrip('/')}/{MARKERS}/{version}")
    fs.create(marker, False).close()
    return target


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest published version of a saved dataset."""
    version = latest_version(spark, path)
    if version is None:
        raise ValueError(f"no saved dataset at {path!r}")
    return spark.read.parquet(f"{path.rstrip('/')}/{version}")


def csv_text(c: Column, dtype: T.DataType) -> Column:
    """One CSV field: digits, shortest doubles, True/False, verbatim text; gaps empty.

    A field holding a comma, a quote, CR or LF is quoted with its quotes doubled.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = double_text(c.cast("double"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def csv_lines(df: DataFrame, key: str) -> DataFrame:
    """The table as CSV lines: ``line_no`` 0 is the header, then one line per row in key order.

    The key itself is not written.
    """
    fields = data_fields(df, key)
    spark = df.sparkSession
    header = ",".join(
        '"' + f.name.replace('"', '""') + '"' if any(ch in f.name for ch in ',"\r\n') else f.name for f in fields
    )
    line = F.concat_ws(",", *[csv_text(col(f.name), f.dataType) for f in fields]) if fields else F.lit("")
    body = with_position(df.select(col(key), line.alias("line")), [col(key)], "__tw_pos")
    body = body.select((F.col("__tw_pos") + 1).cast("long").alias("line_no"), "line")
    return spark.createDataFrame([(0, header)], "line_no bigint, line string").unionByName(body)


def write_csv_lines(lines: DataFrame, folder: str) -> None:
    """Write CSV lines as text part files in line order; only the first part holds the header."""
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(folder)
