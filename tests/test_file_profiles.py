"""A profile kept per data file equals a full pass, whatever files come and go."""

from pyspark.sql import functions as F

from tablewright.operators import file_profiles
from tablewright.operators.file_profiles import refresh_profile


def test_only_new_files_are_read_and_the_result_is_that_of_a_full_pass(spark, data_root, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{data_root}/odd/specimens.parquet")
    path, store = f"file://{tmp_path}/table", f"file://{tmp_path}/store"
    facts, read = file_profiles._facts, []
    monkeypatch.setattr(file_profiles, "_facts", lambda df, fields: read.append(df.count()) or facts(df, fields))
    parts = rows.randomSplit([0.5, 0.3, 0.2], seed=4)
    for i, part in enumerate([*parts, None]):
        if part is not None:
            part.coalesce(2).write.mode("append").parquet(path)
        got = {r.column_name: r for r in refresh_profile(spark, path, store, "row_index").collect()}
        assert len(read) == min(i + 1, 3)
    assert read == [p.count() for p in parts] and len(got) == len(rows.columns) - 1
    n = rows.count()
    x = F.when(~F.isnan("sepal_width_cm"), F.col("sepal_width_cm"))
    mean, std, least, greatest, present = rows.agg(F.avg(x), F.stddev_samp(x), F.min(x), F.max(x), F.count(x)).first()
    r = got["sepal_width_cm"]
    assert (r.n_rows, r.n_missing, r.least, r.greatest) == (n, n - present, least, greatest)
    assert abs(r.mean - mean) < 1e-9 and abs(r["std"] - std) < 1e-9
    assert got["unnamed_16"].missing_pct == 100 and got["unnamed_16"]["mean"] is None and got["species"]["std"] is None

    kept = sorted((tmp_path / "table").glob("*.parquet"))
    spark.read.parquet(str(kept[0])).limit(7).write.mode("overwrite").parquet(path)
    assert {r.n_rows for r in refresh_profile(spark, path, store, "row_index").collect()} == {7}
