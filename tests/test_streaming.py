"""Streaming jobs survive stops and restarts without double counting."""

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from tablewright.sources.sinks import load_table
from tablewright.streaming import profiles


def test_value_counts_resume_after_restart(spark, data_root, tmp_path):
    source = tmp_path / "arriving"
    rows = spark.read.parquet(f"{data_root}/sf0.001/specimens.parquet")
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    out = f"file://{tmp_path}/out"
    for i, part in enumerate(parts):
        source.mkdir(exist_ok=True)
        part.toPandas().to_parquet(source / f"batch{i}.parquet")
        stream = profiles.table_stream(spark, f"file://{source}").select("species")
        # Each run stops after the files present so far; the next run resumes from the checkpoint.
        profiles.run_to_table(profiles.value_counts_stream(stream, "species"), f"{out}/checkpoint", f"{out}/counts")
    got = {r["value"]: r["count"] for r in load_table(spark, f"{out}/counts").collect()}
    want = {r["species"]: r["count"] for r in rows.where(F.col("species").isNotNull()).groupBy("species").count().collect()}
    assert got == want


def test_missing_profile_matches_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    streamed = {r["column_name"]: r for r in profiles.stream_missing_profile(spark, data_dir).collect()}
    df = spark.read.parquet(f"{data_dir}/specimens.parquet")
    assert streamed["sepal_width_cm"]["n_missing"] == df.where("sepal_width_cm IS NULL OR isnan(sepal_width_cm)").count()
    assert all(r["n_rows"] == df.count() for r in streamed.values())


def test_streams_read_folders_and_resume(spark, data_root, tmp_path):
    data_dir = f"file://{tmp_path}/tables"
    rows = spark.read.parquet(f"{data_root}/sf0.001/specimens.parquet")
    rows.repartition(3).write.parquet(f"{data_dir}/specimens.parquet")
    for _ in range(2):
        assert sum(r["count"] for r in profiles.stream_value_counts(spark, data_dir).collect()) == rows.where("species is not null").count()
    rows.limit(10).write.mode("append").parquet(f"{data_dir}/specimens.parquet")
    assert profiles.stream_missing_profile(spark, data_dir).first()["n_rows"] == rows.count() + 10
