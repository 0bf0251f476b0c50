"""Jobs over the dataset catalog: role checks, deduplication, usage and upserts.

The catalog holds one metadata document per stored dataset or working copy.
These jobs audit it against its own rules and keep it current; all are plain
aggregations and joins over the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.rows import with_position
from tablewright.plans import datasets
from tablewright.session import output_path
from tablewright.sources.sinks import latest_version, load_table, save_table
from tablewright.sources.tables import read_table

# Datasets an account may hold.
QUOTA = 3
CATEGORICAL_DTYPES = ["object", "bool"]


def expected_roles(column_datatypes) -> tuple:
    """Numerical and categorical column lists implied by a ``column_datatypes`` array."""
    def is_cat(x):
        return F.coalesce(x["dtype"].isin(CATEGORICAL_DTYPES), F.lit(False))

    numerical = F.transform(F.filter(column_datatypes, lambda x: ~is_cat(x)), lambda x: x["column"])
    categorical = F.transform(F.filter(column_datatypes, is_cat), lambda x: x["column"])
    return numerical, categorical


def role_check(catalog: DataFrame) -> DataFrame:
    """Flag documents whose recorded role lists disagree with their recorded types."""
    numerical, categorical = expected_roles(F.col("column_datatypes"))
    checked = catalog.select(
        "id", "dataset_file_name",
        numerical.alias("expected_numerical"), categorical.alias("expected_categorical"),
        "numerical_column_list", "categorical_column_list", "column_datatypes",
    )
    same = (F.col("expected_numerical").eqNullSafe(F.col("numerical_column_list"))
            & F.col("expected_categorical").eqNullSafe(F.col("categorical_column_list")))
    return checked.select(
        "id", "dataset_file_name", "expected_numerical", "expected_categorical",
        F.when(F.col("column_datatypes").isNotNull(), ~same).alias("stale"),
    )


def dedupe(catalog: DataFrame) -> DataFrame:
    """One document per dataset name: the latest ``last_modified``, ties to the greatest id.

    A NULL ``last_modified`` counts as earliest; documents without a name are
    kept as they are. ``n_merged`` counts the documents that shared the name.
    The choice is an ordinary aggregation over a struct ordering, which Spark
    combines map-side, so one hot name never gathers in a task.
    """
    named = catalog.where(F.col("dataset_file_name").isNotNull())
    order = F.struct(F.col("last_modified").isNotNull().alias("known"), F.col("last_modified"), F.col("id"))
    best = named.groupBy("dataset_file_name").agg(
        F.max_by("id", order).alias("id"), F.count(F.lit(1)).alias("n_merged"))
    kept = named.join(best.select("id", "n_merged"), "id")
    unnamed = catalog.where(F.col("dataset_file_name").isNull()).withColumn("n_merged", F.lit(1).cast("long"))
    return kept.unionByName(unnamed)


def usage(accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per account: originals, working copies, stored megabytes, and quota checks."""
    docs = catalog.where(F.col("user_id").isNotNull()).select(
        "user_id", "dataset_file_name", F.coalesce(F.col("is_copy"), F.lit(False)).alias("copy"), "dataset_size")
    # Documents sharing a name and copy flag are one dataset stored twice.
    datasets_ = docs.where(F.col("dataset_file_name").isNotNull()).groupBy("user_id", "dataset_file_name", "copy").agg(
        F.max("dataset_size").alias("size"))
    per_user = datasets_.groupBy("user_id").agg(
        F.count_if(~F.col("copy")).alias("n_originals"),
        F.count_if(F.col("copy")).alias("n_copies"),
        F.sum(F.when(~F.col("copy"), F.col("size"))).alias("stored_mb"),
    )
    joined = accounts.select(F.col("id").alias("user_id"), "db_count").join(per_user, "user_id", "left")
    n_orig = F.coalesce("n_originals", F.lit(0)).cast("long")
    return joined.select(
        "user_id", "db_count", n_orig.alias("n_originals"),
        F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"),
        F.coalesce("stored_mb", F.lit(0.0)).alias("stored_mb"),
        (F.coalesce(F.col("db_count").cast("long"), F.lit(0)) != n_orig).alias("count_mismatch"),
        (n_orig > QUOTA).alias("over_quota"),
    )


def upsert_documents(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Replace catalog documents by name with ``documents``; other documents stay.

    New documents take fresh ids above the catalog's largest id. Fields that they lack,
    such as the owner and the dates, are taken from the document they replace.
    """
    max_id = catalog.agg(F.max("id")).first()[0] or 0
    keep = catalog.join(documents.select("dataset_file_name").distinct(), "dataset_file_name", "left_anti")
    # New documents are numbered by name after the largest id, without a one-task window.
    numbered = with_position(documents, ["dataset_file_name"], "__tw_pos").withColumn(
        "id", F.lit(max_id) + F.col("__tw_pos") + 1).drop("__tw_pos")
    cols = catalog.columns
    lacking = [c for c in cols if c not in numbered.columns]
    replaced = catalog.groupBy("dataset_file_name").agg(F.max_by(F.struct(*cols), "id").alias("__tw_old"))
    filled = numbered.join(replaced, "dataset_file_name", "left").select(*[
        (F.col(f"__tw_old.{c}") if c in lacking else F.col(c)).cast(catalog.schema[c].dataType).alias(c) for c in cols
    ])
    return keep.select(*cols).unionByName(filled)


def repair_roles(catalog: DataFrame) -> DataFrame:
    """Rewrite stale role lists from each document's recorded column types.

    Documents without recorded types are left as they are; ``repaired`` flags the
    documents whose lists changed.
    """
    checked = role_check(catalog).select("id", "expected_numerical", "expected_categorical", "stale")
    joined = catalog.join(checked, "id", "left")
    fix = F.coalesce(F.col("stale"), F.lit(False))
    return joined.select(
        *[F.when(fix, F.col("expected_numerical")).otherwise(F.col(c)).alias(c) if c == "numerical_column_list"
          else F.when(fix, F.col("expected_categorical")).otherwise(F.col(c)).alias(c) if c == "categorical_column_list"
          else F.col(c) for c in catalog.columns],
        fix.alias("repaired"),
    )


def shape_check(catalog: DataFrame) -> DataFrame:
    """Documents whose recorded shape disagrees with itself.

    ``n_values`` should be ``n_rows * n_columns``, and ``column_list`` and
    ``column_datatypes`` should each hold ``n_columns`` entries. A NULL part makes
    the check unknown (NULL) rather than a disagreement.
    """
    values_ok = F.col("n_values") == F.col("n_rows") * F.col("n_columns")
    list_ok = F.size("column_list") == F.col("n_columns")
    types_ok = F.size("column_datatypes") == F.col("n_columns")
    checked = catalog.select(
        "id", "dataset_file_name", "n_rows", "n_columns", "n_values",
        F.when(F.col("n_values").isNotNull() & F.col("n_rows").isNotNull() & F.col("n_columns").isNotNull(),
               values_ok).alias("values_match"),
        F.when(F.col("column_list").isNotNull() & F.col("n_columns").isNotNull(), list_ok).alias("columns_match"),
        F.when(F.col("column_datatypes").isNotNull() & F.col("n_columns").isNotNull(), types_ok)
        .alias("types_match"),
    )
    return checked.where(~F.col("values_match") | ~F.col("columns_match") | ~F.col("types_match"))


# Jobs ---------------------------------------------------------------------


def saved_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as the last job saved it, else the stored table."""
    folder = output_path(spark, "dataset_catalog", data_dir)
    return load_table(spark, folder) if latest_version(spark, folder) else read_table(spark, data_dir, "dataset_catalog")


def catalog_role_check(spark, data_dir):
    """Documents whose role lists are stale."""
    return role_check(read_table(spark, data_dir, "dataset_catalog"))


def catalog_dedupe(spark, data_dir):
    """Reduce the saved catalog to one document per dataset name; return the stored table's reduction."""
    save_table(dedupe(saved_catalog(spark, data_dir)).drop("n_merged"), output_path(spark, "dataset_catalog", data_dir))
    return dedupe(read_table(spark, data_dir, "dataset_catalog")).select("id", "dataset_file_name", "user_id", "last_modified", "n_merged")


def user_dataset_usage(spark, data_dir):
    """Stored dataset counts per account against the catalog."""
    return usage(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "dataset_catalog"))


def refresh_dataset_metadata(spark, data_dir, dataset_file_name: str = "specimens"):
    """Recompute the dataset's catalog document and upsert it into the catalog by name."""
    document = datasets.refresh_metadata_document(datasets.load(spark, data_dir), datasets.KEY)
    merged = upsert_documents(saved_catalog(spark, data_dir), document.withColumn("dataset_file_name", F.lit(dataset_file_name)))
    save_table(merged, output_path(spark, "dataset_catalog", data_dir))
    return document


def clean_dataset(spark, data_dir):
    """Clean the dataset, save it as the new version and update its catalog document."""
    target = output_path(spark, "saved_specimens", data_dir)
    save_table(datasets.clean(datasets.load(spark, data_dir)), target)
    cleaned = load_table(spark, target)
    document = datasets.refresh_metadata_document(cleaned, datasets.KEY).withColumn("dataset_file_name", F.lit(datasets.DATASET))
    save_table(upsert_documents(saved_catalog(spark, data_dir), document), output_path(spark, "dataset_catalog", data_dir))
    return cleaned


def catalog_repair_roles(spark, data_dir):
    """Rewrite stale role lists of the saved catalog; return the stored table's documents with theirs rewritten."""
    save_table(repair_roles(saved_catalog(spark, data_dir)).drop("repaired"), output_path(spark, "dataset_catalog", data_dir))
    return repair_roles(read_table(spark, data_dir, "dataset_catalog")).select("id", "dataset_file_name", "numerical_column_list", "categorical_column_list", "repaired")


def catalog_shape_check(spark, data_dir):
    """Catalog documents whose value count or column lists disagree with their shape."""
    return shape_check(read_table(spark, data_dir, "dataset_catalog"))
