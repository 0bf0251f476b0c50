"""Feature preparation that is fitted once, stored, and applied to later rows unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import present
from tablewright.operators.fit import numeric_stats
from tablewright.operators.impute import fill
from tablewright.schema import col, field
from tablewright.sources.sinks import load_table, save_table


def fit_features(training: DataFrame, folder: str, numbers: list[str], coded: str, target: str, shared: str) -> None:
    """Fit on ``training`` and store three tables in ``folder``, which ``apply_features`` reads.

    ``numbers`` gets medians, and means and population deviations of the filled columns;
    ``coded`` smoothed means of the 0/1 column ``target`` per category; ``shared`` each
    category's share of rows. A missing category is one of its own.
    """
    spark = training.sparkSession
    fields = [field(training, c) for c in numbers]
    medians = {c: s["median"] for c, s in numeric_stats(training, fields, ("median",)).items()}
    filled = fill(training.select(*map(col, numbers)), medians, widen=True)
    spread = numeric_stats(filled, [field(filled, c) for c in numbers], ("mean", "std_pop"))
    rows = [(c, medians[c], spread[c]["mean"], spread[c]["std_pop"]) for c in numbers]
    save_table(spark.createDataFrame(rows, "name string, median double, mean double, deviation double"), f"{folder}/numbers")

    y = present(target, training.schema[target].dataType).cast("double")
    overall = training.agg(F.avg(y)).first()[0]
    n, mean = F.count(y), F.avg(y)
    weight = 1 / (1 + F.exp(-(n - 20) / 10.0))
    code = F.when(n > 0, weight * mean + (1 - weight) * F.lit(overall)).otherwise(F.lit(overall))
    codes = training.groupBy(present(coded, training.schema[coded].dataType).alias("category")).agg(code.alias("code"))
    save_table(codes.withColumn("overall", F.lit(overall).cast("double")), f"{folder}/codes")
    total = training.count()
    shares = training.groupBy(present(shared, training.schema[shared].dataType).alias("category")).agg((F.count(F.lit(1)) / F.lit(total)).alias("share"))
    save_table(shares, f"{folder}/shares")


def apply_features(spark: SparkSession, rows: DataFrame, folder: str, key: str, coded: str, shared: str) -> DataFrame:
    """Prepare rows from what ``fit_features`` stored: the key, the scaled numbers, ``<coded>_code`` and ``<shared>_share``.

    A column without spread gives 0. Categories that the training rows lacked get the
    overall mean and a share of 0.
    """
    scaled = []
    fitted = {r["name"]: r for r in load_table(spark, f"{folder}/numbers").collect()}
    for r in (fitted[c] for c in rows.columns if c in fitted):
        x = F.coalesce(present(r["name"], rows.schema[r["name"]].dataType).cast("double"), F.lit(r.median))
        scaled.append(((x - r.mean) / r.deviation if r.deviation else F.lit(0.0)).alias(r["name"]))
    codes, shares = load_table(spark, f"{folder}/codes"), load_table(spark, f"{folder}/shares")
    overall = codes.select("overall").first()
    place, kind = present(coded, rows.schema[coded].dataType), present(shared, rows.schema[shared].dataType)
    joined = rows.select(col(key), *scaled, place.alias("__tw_coded"), kind.alias("__tw_shared"))
    joined = joined.join(codes.select(F.col("category").alias("__tw_a"), "code"), F.col("__tw_coded").eqNullSafe(F.col("__tw_a")), "left")
    joined = joined.join(shares.select(F.col("category").alias("__tw_b"), "share"), F.col("__tw_shared").eqNullSafe(F.col("__tw_b")), "left")
    return joined.select(*[col(c) for c in joined.columns if not c.startswith("__tw_") and c not in ("code", "share")],
                         F.coalesce("code", F.lit(overall and overall[0])).alias(f"{coded}_code"), F.coalesce("share", F.lit(0.0)).alias(f"{shared}_share"))
