"""Jobs over a stored dataset: the portal's explore, clean and encode actions.

Each job reads ``<data_dir>/specimens.parquet`` (a plant-measurement upload whose
``row_index`` column is the row order), applies one portal action with the
arguments a user would send, and returns a tidy DataFrame keyed by ``row_index``
or by column name. Jobs that store results write them under the session's
output folder and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import present, value_text
from tablewright.operators import binning, charts, columns, duplicates, encode, features, file_positions, file_profiles, filters, impute, labels, profile, rows, scale, transform, value_dictionary
from tablewright.operators.binning import Range
from tablewright.operators.fit import numeric_stats
from tablewright.operators.quantiles import exact_quantiles
from tablewright.schema import CATEGORICAL, col, data_fields
from tablewright.session import output_path
from tablewright.sources.sinks import csv_lines, load_table, save_table, write_csv_lines
from tablewright.sources.tables import read_table, table_path

DATASET = "specimens"
KEY = "row_index"
MEASUREMENTS = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]
# The user ranges of the custom binning action on petal length.
PETAL_RANGES = [
    Range(0, 2, "short", True, False),
    Range(2, 5, "medium", True, False),
    Range(5, 10, "long", True, True),
]
PETAL_DEFAULT = "other"
# Misspellings of species and their corrections.
SPELLINGS = [("florix-alba", "Florix-alba"), ("FLORIX-RUBRA", "Florix-rubra"), ("Florix-Rubra", "Florix-rubra")]
# The user mapping of the ordinal encoding of grade.
GRADE_ORDER = {"low": 0, "medium": 1, "high": 2}


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DATASET)


def _complete(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is present: binning refuses a column with gaps."""
    return filters.drop_null_rows(df, column)


# Charts -------------------------------------------------------------------


def value_counts(spark, data_dir):
    """Bar chart of species."""
    return charts.value_counts(load(spark, data_dir), "species")


def value_shares(spark, data_dir):
    """Pie chart of species."""
    return charts.value_shares(load(spark, data_dir), "species")


def histogram(spark, data_dir):
    """Histogram of petal length in ten bins."""
    return charts.histogram(load(spark, data_dir), "petal_length_cm", 10)


def density(spark, data_dir):
    """Kernel density of sepal length at 1,000 points."""
    return charts.density(load(spark, data_dir), "sepal_length_cm", 1000)


def box_stats(spark, data_dir):
    """Box plot of petal length."""
    return charts.box_stats(load(spark, data_dir), "petal_length_cm")


def outlier_rows(spark, data_dir):
    """Box-plot outliers of every numerical column, to inspect and correct them."""
    return charts.outlier_rows(load(spark, data_dir), KEY)


def index_series(spark, data_dir):
    """Line chart of sepal length against row position."""
    return charts.index_series(load(spark, data_dir), "sepal_length_cm", KEY)


def index_series_thinned(spark, data_dir):
    """Line chart of sepal length thinned to about 1,000 buckets."""
    return charts.index_series_thinned(load(spark, data_dir), "sepal_length_cm", KEY, 1000)


def xy_series(spark, data_dir):
    """Scatter chart of sepal length against petal length."""
    return charts.xy_series(load(spark, data_dir), "sepal_length_cm", "petal_length_cm", KEY).select(
        KEY, "x", "y")


def xy_series_sample(spark, data_dir):
    """Scatter chart from a repeatable 1% sample."""
    return charts.xy_series_sample(load(spark, data_dir), "sepal_length_cm", "petal_length_cm", KEY, 0.01)


def hexbin(spark, data_dir):
    """Hexagonal bins of sepal length against petal length, 100 cells wide."""
    return charts.hexbin(load(spark, data_dir), "sepal_length_cm", "petal_length_cm", 100)


# Binning ------------------------------------------------------------------


def bin_uniform(spark, data_dir):
    """Five equal-width bins of petal length."""
    df = _complete(load(spark, data_dir), "petal_length_cm").select(KEY, "petal_length_cm")
    return binning.bin_uniform(df, "petal_length_cm", 5).select(KEY, F.col("petal_length_cm").alias("bin"))


def bin_quantile(spark, data_dir):
    """Five equal-frequency bins of petal length, exact edges."""
    df = _complete(load(spark, data_dir), "petal_length_cm").select(KEY, "petal_length_cm")
    return binning.bin_quantile(df, "petal_length_cm", 5).select(KEY, F.col("petal_length_cm").alias("bin"))


def bin_quantile_approx(spark, data_dir):
    """Five equal-frequency bins of petal length, approximate edges."""
    df = _complete(load(spark, data_dir), "petal_length_cm").select(KEY, "petal_length_cm")
    return binning.bin_quantile(df, "petal_length_cm", 5, approx=True).select(
        KEY, F.col("petal_length_cm").alias("bin"))


def bin_kmeans(spark, data_dir):
    """Five k-means bins of petal length."""
    df = _complete(load(spark, data_dir), "petal_length_cm").select(KEY, "petal_length_cm")
    return binning.bin_kmeans(df, "petal_length_cm", 5).select(KEY, F.col("petal_length_cm").alias("bin"))


def bin_custom(spark, data_dir):
    """Petal length labelled short, medium, long or other."""
    df = _complete(load(spark, data_dir), "petal_length_cm")
    return binning.bin_custom(df, "petal_length_cm", PETAL_RANGES, PETAL_DEFAULT).select(
        KEY, F.col("petal_length_cm").alias("label"))


def bin_one_hot(spark, data_dir):
    """Five equal-width bins of petal length as indicators petal_bin_0..4."""
    df = _complete(load(spark, data_dir), "petal_length_cm")
    return binning.bin_one_hot(df, "petal_length_cm", KEY, "uniform", 5, "petal_bin_")


def bin_custom_one_hot(spark, data_dir):
    """Petal length labels as indicators petal_<label>."""
    df = _complete(load(spark, data_dir), "petal_length_cm")
    return binning.bin_custom_one_hot(df, "petal_length_cm", KEY, PETAL_RANGES, PETAL_DEFAULT, "petal")


# Encoding -----------------------------------------------------------------


def encode_one_hot(spark, data_dir):
    """Species as one indicator per category, numbered by first appearance."""
    return encode.encode_one_hot(load(spark, data_dir), "species", KEY, "Species")


def encode_target(spark, data_dir):
    """Site replaced by its smoothed flowering rate."""
    df = encode.encode_target(load(spark, data_dir), "site", "flowering", "site_encoded")
    return df.select(KEY, "site_encoded")


def encode_leave_one_out(spark, data_dir):
    """Site replaced by its flowering rate, no row left out."""
    df = encode.encode_leave_one_out(load(spark, data_dir), "site", "flowering", "site_encoded")
    return df.select(KEY, "site_encoded")


def encode_leave_one_out_exclusive(spark, data_dir):
    """Site replaced by the flowering rate of the other rows of its site."""
    df = encode.encode_leave_one_out(load(spark, data_dir), "site", "flowering", "site_encoded", exclude_self=True)
    return df.select(KEY, "site_encoded")


def encode_binary(spark, data_dir):
    """Site numbered by first appearance, written over bit columns."""
    return encode.encode_binary(load(spark, data_dir), "site", KEY, "site")


def encode_frequency(spark, data_dir):
    """Site replaced by its row count and share."""
    return encode.encode_frequency(load(spark, data_dir).select(KEY, "site"), "site").select(
        KEY, "site_count", "site_share")


def encode_columns(spark, data_dir):
    """Species, site, grade and the verified flag under every encoder, fitted together."""
    return encode.encode_columns(load(spark, data_dir), ["species", "site", "grade", "verified"], "flowering", KEY)


def encode_ordinal(spark, data_dir):
    """Grade replaced by its rank among the sorted grades."""
    return encode.encode_ordinal(load(spark, data_dir).select(KEY, "grade"), "grade")


def encode_ordinal_mapped(spark, data_dir):
    """Grade mapped low=0, medium=1, high=2, anything else -1."""
    return encode.encode_ordinal_mapped(load(spark, data_dir).select(KEY, "grade"), "grade", GRADE_ORDER)


# Overview and profiles ----------------------------------------------------


def table_profile(spark, data_dir):
    """Shape, types and roles of the dataset's columns."""
    return profile.table_profile(load(spark, data_dir), KEY)


def dataset_overview(spark, data_dir):
    """Shape, types, roles and the first five rows of each column, as text."""
    df = load(spark, data_dir)
    fields = data_fields(df, KEY)
    head = rows.head_rows(df, KEY, 5)
    texts = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), value_text(f.name, f.dataType).alias("text")) for f in fields
    ])
    cells = head.select(col(KEY).alias("__tw_key"), F.inline(texts))
    heads = cells.groupBy("column_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("__tw_key", "text"))), lambda s: s["text"])
        .alias("head_values"))
    base = profile.table_profile(df, KEY)
    return base.join(heads, "column_name", "left").select(
        "column_name", "position", "data_type", "role", "n_rows", "n_columns", "n_values",
        F.coalesce("head_values", F.array().cast("array<string>")).alias("head_values"),
    )


def column_info_report(spark, data_dir):
    """Type and role of each column, and the first 100 distinct values of categorical ones."""
    df = load(spark, data_dir)
    firsts = profile.distinct_values(df, KEY, 100)
    lists = firsts.groupBy("column_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "value"))), lambda s: s["value"])
        .alias("distinct_values"))
    base = profile.table_profile(df, KEY).select("column_name", "position", "data_type", "role")
    return base.join(lists, "column_name", "left").select(
        "column_name", "position", "data_type", "role",
        F.when(F.col("role") == CATEGORICAL, F.col("distinct_values")).alias("distinct_values"),
    )


def describe_numerical(spark, data_dir):
    """Summary statistics of every numerical column, exact quartiles."""
    return profile.describe_numerical(load(spark, data_dir), KEY)


def describe_column(spark, data_dir):
    """Summary statistics of sepal width alone."""
    return profile.describe_numerical(load(spark, data_dir), KEY, column="sepal_width_cm")


def describe_numerical_approx(spark, data_dir):
    """Summary statistics of every numerical column, approximate quartiles."""
    return profile.describe_numerical(load(spark, data_dir), KEY, approx=True).drop("data_type")


def describe_categorical(spark, data_dir):
    """Counts and mode of every categorical column."""
    return profile.describe_categorical(load(spark, data_dir), KEY)


def table_composition(spark, data_dir):
    """Numerical versus categorical columns, missing versus present cells."""
    return profile.table_composition(load(spark, data_dir), KEY)


def missing_by_column(spark, data_dir):
    """Missing percentage per column, highest first."""
    return profile.missing_by_column(load(spark, data_dir), KEY)


def missing_overall(spark, data_dir):
    """Missing cells over all cells."""
    return profile.missing_overall(load(spark, data_dir), KEY)


def missing_value_report(spark, data_dir):
    """Per-column missing percentages plus the overall row, ranked 0."""
    df = load(spark, data_dir)
    per_column = profile.missing_by_column(df, KEY)
    overall = profile.missing_overall(df, KEY).select(
        "column_name", "missing_pct", "present_pct",
        F.lit(False).alias("is_column_deleted"), F.lit(0).alias("rank"))
    return per_column.unionByName(overall)


def growing_table_profile(spark, data_dir):
    """Gaps and summary statistics of every column; a rerun reads only data files that came since."""
    store = output_path(spark, "file_profiles", data_dir)
    return file_profiles.refresh_profile(spark, table_path(data_dir, DATASET), store, KEY)


def missing_report_working_copy(spark, data_dir):
    """Missing report of a copy without notes and unnamed_16, which are listed as deleted."""
    original = load(spark, data_dir)
    copy = columns.drop_columns(original, ["notes", "unnamed_16"])
    return profile.missing_by_column(copy, KEY, original=original)


def distinct_values(spark, data_dir):
    """First 100 distinct values of each categorical column."""
    return profile.distinct_values(load(spark, data_dir), KEY, 100)


def distinct_count_approx(spark, data_dir):
    """Approximate distinct counts of the categorical columns."""
    return profile.distinct_count_approx(load(spark, data_dir), KEY)


def correlation_matrix(spark, data_dir):
    """Pearson correlation of every pair of numerical columns."""
    return profile.correlation_matrix(load(spark, data_dir), None, KEY)


# Rows ---------------------------------------------------------------------


def with_row_index(spark, data_dir):
    """Dense row positions in row order."""
    return rows.with_position(load(spark, data_dir).select(KEY), [col(KEY)]).select(KEY, "position")


def sort_rows(spark, data_dir):
    """Sort by species ascending, then petal length descending, gaps last."""
    df = load(spark, data_dir).select(KEY, "species", "petal_length_cm")
    return rows.sort_rows(df, {"species": True, "petal_length_cm": False}, KEY).select(
        "sort_position", KEY, "species", "petal_length_cm")


def head_rows(spark, data_dir):
    """The first five rows."""
    return rows.head_rows(load(spark, data_dir), KEY, 5)


def slice_rows(spark, data_dir):
    """Positions 1000 (included) to 1010 (excluded)."""
    df = load(spark, data_dir).select(KEY, "species")
    return rows.slice_rows(df, [col(KEY)], 1000, 1010).select("position", KEY, "species")


def preview_rows(spark, data_dir):
    """All rows if at most 50, else the first and last five, with the row count."""
    return rows.preview_rows(load(spark, data_dir).select(KEY), [KEY]).select("position", KEY, "n_rows")


def drop_rows_by_position(spark, data_dir):
    """Drop positions 1000 to 1999 and renumber."""
    return rows.drop_rows_by_position(load(spark, data_dir).select(KEY), KEY, 1000, 1999).select(
        KEY, "new_position")


def paginate(spark, data_dir):
    """Page 3 of the rows with species alba or rubra and petal length in 1..5."""
    df = load(spark, data_dir)
    kept = filters.filter_between(
        filters.filter_in(df, {"species": ["Florix-alba", "Florix-rubra"]}), {"petal_length_cm": (1.0, 5.0)})
    page = rows.paginate(df.select(KEY), KEY, kept.select(KEY, "species", "petal_length_cm"), 3)
    return page.select("index", KEY, "species", "petal_length_cm", "n_rows", "n_pages")


def last_page(spark, data_dir):
    """Store the dataset in row order, and read its last page from the file that holds it."""
    target = output_path(spark, "browsed_specimens", data_dir)
    version = save_table(load(spark, data_dir).orderBy(KEY), target)
    positions = file_positions.refresh_positions(spark, version, f"{target}_positions", KEY)
    page = file_positions.stored_page(spark, version, positions, KEY, -1)
    return page.select("index", KEY, "species", "petal_length_cm", "n_rows", "n_pages")


def explore_table(spark, data_dir):
    """The table browser: filter, sort, project, slice [0, 200), then the preview."""
    shown = rows.query_table(
        load(spark, data_dir), KEY,
        values={"species": ["Florix-alba", "Florix-lutea"]}, ranges={"sepal_length_cm": (4.5, 6.5)},
        sort={"petal_length_cm": False}, columns=["species", "petal_length_cm", "sepal_length_cm"],
        start=0, end=200)
    return shown.select("position", KEY, "species", "petal_length_cm", "sepal_length_cm", "n_rows")


def search_values(spark, data_dir):
    """Species values starting with 'florix-r', ignoring case."""
    return filters.search_values(load(spark, data_dir), "species", KEY, prefix="florix-r")


def search_value_dictionary(spark, data_dir):
    """Store a dictionary of all text columns, and find species values starting with 'florix-r' in it."""
    folder = output_path(spark, "value_dictionary", data_dir)
    df = load(spark, data_dir)
    value_dictionary.store_value_dictionary(df, ["species", "site", "grade", "notes"], KEY, folder)
    return value_dictionary.search_dictionary(spark, folder, "species", "florix-r")


def search_values_regex(spark, data_dir):
    """Species values matching 'florix-(alba|rosé)' at the start, ignoring case."""
    return filters.search_values(load(spark, data_dir), "species", KEY, pattern="florix-(alba|rosé)")


# Cleaning -----------------------------------------------------------------


def select_columns(spark, data_dir):
    """Species, petal length and site."""
    return columns.select_columns(load(spark, data_dir), ["species", "petal_length_cm", "site"], keep=[KEY])


def select_by_role(spark, data_dir):
    """The categorical columns."""
    return columns.select_by_role(load(spark, data_dir), CATEGORICAL, KEY)


def drop_columns(spark, data_dir):
    """Drop notes and unnamed_16."""
    return columns.drop_columns(load(spark, data_dir), ["notes", "unnamed_16"])


def rename_columns(spark, data_dir):
    """Swap sepal length and width; an unknown name is ignored."""
    renamed = columns.rename_columns(load(spark, data_dir), {
        "sepal_length_cm": "sepal_width_cm", "sepal_width_cm": "sepal_length_cm", "NoSuchColumn": "x"})
    return renamed.select(KEY, "sepal_length_cm", "sepal_width_cm")


def filter_in(spark, data_dir):
    """Species alba or lutea, grade low or high."""
    df = filters.filter_in(load(spark, data_dir), {
        "species": ["Florix-alba", "Florix-lutea"], "grade": ["low", "high"]})
    return df.select(KEY, "species", "grade")


def filter_between(spark, data_dir):
    """Sepal length in 5..6 and petal width in 0.2..1.5."""
    df = filters.filter_between(load(spark, data_dir), {
        "sepal_length_cm": (5.0, 6.0), "petal_width_cm": (0.2, 1.5)})
    return df.select(KEY, "sepal_length_cm", "petal_width_cm")


def drop_rows_by_value(spark, data_dir):
    """Drop species nana or FLORIX-RUBRA and grade n/a."""
    df = filters.drop_rows_by_value(load(spark, data_dir), {
        "species": ["Florix-nana", "FLORIX-RUBRA"], "grade": ["n/a"]})
    return df.select(KEY, "species", "grade")


def drop_rows_by_range(spark, data_dir):
    """Drop petal lengths in 1..5 and gaps."""
    df = filters.drop_rows_by_range(load(spark, data_dir), {"petal_length_cm": (1.0, 5.0)})
    return df.select(KEY, "petal_length_cm")


def drop_null_rows(spark, data_dir):
    """Drop rows missing sepal width."""
    return filters.drop_null_rows(load(spark, data_dir), "sepal_width_cm").select(KEY, "sepal_width_cm")


def drop_incomplete_rows(spark, data_dir):
    """Drop notes and unnamed_16, then every row with a gap."""
    narrowed = columns.drop_columns(load(spark, data_dir), ["notes", "unnamed_16"])
    return filters.drop_incomplete_rows(narrowed, KEY).select(KEY, "species")


def drop_incomplete_columns(spark, data_dir):
    """Which columns survive dropping every column with a gap."""
    _, report = filters.drop_incomplete_columns(load(spark, data_dir), KEY)
    return report


def find_replace(spark, data_dir):
    """Fix three misspellings of species, whole values only."""
    return transform.find_replace(load(spark, data_dir), "species", SPELLINGS).select(KEY, "species")


def find_replace_columns(spark, data_dir):
    """Correct species, grades, two sites that were mixed up, and a petal length."""
    df = transform.find_replace_columns(load(spark, data_dir), {
        "species": SPELLINGS,
        "grade": [("High", "high"), ("MEDIUM", "medium")],
        "site": [("S-0001", "S-0002"), ("S-0002", "S-0001")],
        "petal_length_cm": [(450.0, 4.5)],
    })
    return df.select(KEY, "species", "grade", "site", "petal_length_cm")


def cast_columns(spark, data_dir):
    """Petal length to int, stem count to double, strictly."""
    df = transform.cast_columns(load(spark, data_dir), {"petal_length_cm": "int32", "stem_count": "float64"})
    return df.select(KEY, "petal_length_cm", "stem_count")


def to_numerical(spark, data_dir):
    """Parse stem height as numbers leniently."""
    return transform.to_numerical(load(spark, data_dir), ["stem_height"]).select(KEY, "stem_height")


def to_categorical(spark, data_dir):
    """Stem count and sepal length as text."""
    df = transform.to_categorical(load(spark, data_dir), ["stem_count", "sepal_length_cm"])
    return df.select(KEY, "stem_count", "sepal_length_cm")


def log_transform(spark, data_dir):
    """Natural log of bloom score."""
    return transform.log_transform(load(spark, data_dir), ["bloom_score"]).select(KEY, "bloom_score")


def exp_transform(spark, data_dir):
    """e to the bloom score."""
    return transform.exp_transform(load(spark, data_dir), ["bloom_score"]).select(KEY, "bloom_score")


# Imputation and scaling ---------------------------------------------------


def impute_mean(spark, data_dir):
    """Fill petal width with its mean."""
    return impute.impute_mean(load(spark, data_dir), "petal_width_cm").select(KEY, "petal_width_cm")


def impute_median(spark, data_dir):
    """Fill sepal width with its exact median."""
    return impute.impute_median(load(spark, data_dir), "sepal_width_cm").select(KEY, "sepal_width_cm")


def impute_median_approx(spark, data_dir):
    """Fill sepal width with an approximate median."""
    return impute.impute_median(load(spark, data_dir), "sepal_width_cm", approx=True).select(KEY, "sepal_width_cm")


def impute_mode(spark, data_dir):
    """Fill species with its mode."""
    return impute.impute_mode(load(spark, data_dir), "species").select(KEY, "species")


def impute_constant(spark, data_dir):
    """Fill stem count with 0."""
    return impute.impute_constant(load(spark, data_dir), "stem_count", 0).select(KEY, "stem_count")


def impute_all_mean(spark, data_dir):
    """Means for numerical columns, modes for categorical ones."""
    return impute.impute_all(load(spark, data_dir), "mean", KEY)


def impute_all_median(spark, data_dir):
    """Medians for numerical columns, modes for categorical ones."""
    return impute.impute_all(load(spark, data_dir), "median", KEY)


def impute_all_mode(spark, data_dir):
    """Modes for every column."""
    return impute.impute_all(load(spark, data_dir), "mode", KEY)


def standardize(spark, data_dir):
    """Standardize sepal length, petal length and the constant calibration factor."""
    cols = ["sepal_length_cm", "petal_length_cm", "calib_factor"]
    return scale.standardize(load(spark, data_dir).select(KEY, *cols), cols)


def normalize(spark, data_dir):
    """Min-max scale sepal length, petal length and the calibration factor."""
    cols = ["sepal_length_cm", "petal_length_cm", "calib_factor"]
    return scale.normalize(load(spark, data_dir).select(KEY, *cols), cols)


# Edit chains and storage --------------------------------------------------


def prepare(df: DataFrame) -> DataFrame:
    """Drop species Florix-nana, fill petal length with its median, scale it to 0..1, count sites.

    The range of the filled column follows from the range, the number of gaps and
    the median (a fill can only widen it to the median), so no pass over the
    filled column is needed; the median itself is an exact distributed selection.
    """
    kept = filters.drop_rows_by_value(df.select(KEY, "species", "petal_length_cm", "site"),
                                      {"species": ["Florix-nana"]})
    x = present("petal_length_cm", kept.schema["petal_length_cm"].dataType)
    fit = kept.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count_if(x.isNull()).alias("gaps")).first()
    median = exact_quantiles(kept, {"petal_length_cm": x}, [0.5])["petal_length_cm"][0]
    lo, hi = fit["lo"], fit["hi"]
    if fit["gaps"] and median is not None:
        lo, hi = min(lo, median), max(hi, median)
    filled = F.coalesce(x, F.lit(median).cast("double"))
    if lo is None or lo == hi:
        scaled = F.when(filled.isNotNull(), F.lit(0.0))
    else:
        scaled = (filled - F.lit(lo)) / F.lit(hi - lo)
    counted = encode.count_categories(kept.select(KEY, "site", scaled.alias("petal_length_scaled")), "site",
                                      "site_count")
    return counted.select(KEY, "petal_length_scaled", "site_count")


def prepare_for_model(spark, data_dir):
    """The flagship edit chain, written as a saved table and read back."""
    target = output_path(spark, "prepared_specimens", data_dir)
    save_table(prepare(load(spark, data_dir)), target)
    return load_table(spark, target)


def clean(df: DataFrame) -> DataFrame:
    """Drop empty columns, unify labels, parse stem heights, drop impossible petals, fill every gap."""
    df = columns.drop_columns(df, ["calib_factor", "unnamed_16"])
    df = transform.to_numerical(transform.find_replace(df, "species", SPELLINGS), ["stem_height"])
    df = filters.drop_rows_by_value(df, {"petal_length_cm": [0.0, -1.0, 99.9, 450.0]})
    return impute.impute_all(df, "median", KEY)


def working_copy_diff(spark, data_dir):
    """What saving a working copy with a few edits would change in the saved dataset."""
    saved = load(spark, data_dir)
    copy = filters.drop_rows_by_value(columns.drop_columns(saved, ["unnamed_16"]), {"species": ["Florix-nana"]})
    copy = impute.impute_median(transform.find_replace(copy, "species", SPELLINGS), "sepal_width_cm")
    return profile.compare_versions(saved, copy, KEY)


def feature_matrix(spark, data_dir):
    """Median-filled standardized measurements and species indicators, in long form."""
    base = load(spark, data_dir).select(KEY, *MEASUREMENTS, "species")
    medians = numeric_stats(base, [base.schema[m] for m in MEASUREMENTS], ("median",))
    filled = impute.fill(base, {m: medians[m]["median"] for m in MEASUREMENTS}, widen=True)
    scaled = scale.standardize(filled, MEASUREMENTS)
    # Every row is returned once for each species, so the names travel with the plan.
    species = [r[0] for r in base.select("species").distinct().collect()]
    numeric = [F.struct(F.lit(m).alias("feature"), col(m).alias("value")) for m in MEASUREMENTS]
    indicators = F.transform(F.array(*[F.lit(v).cast("string") for v in species]).cast("array<string>"), lambda v: F.struct(
        F.concat(F.lit("Species_"), F.coalesce(v, F.lit("nan"))).alias("feature"),
        F.col("species").eqNullSafe(v).cast("double").alias("value")))
    return scaled.select(KEY, F.inline(F.concat(F.array(*numeric), indicators)))


def drop_repeated_rows(spark, data_dir):
    """The first row of each set of repeated ones, and how many rows the set has."""
    return duplicates.drop_repeated_rows(load(spark, data_dir), KEY).select(KEY, "n_rows")


def split_for_training(spark, data_dir):
    """A fifth of the distinct rows of each species for tests, the rest for training."""
    return duplicates.split_rows(load(spark, data_dir), KEY, "species").select(KEY, "split")


def suggest_label_fixes(spark, data_dir):
    """Labels that differ from a more common spelling in case, white space or Unicode form only."""
    return labels.suggest_label_fixes(load(spark, data_dir), ["species", "site", "collected_on", "stem_height", "grade", "notes"])


def prepare_new_rows(spark, data_dir):
    """Fit features on verified rows, store them, and prepare all other rows from what is stored."""
    folder = output_path(spark, "fitted_features", data_dir)
    df = load(spark, data_dir)
    features.fit_features(df.where("verified"), folder, MEASUREMENTS, coded="site", target="flowering", shared="species")
    return features.apply_features(spark, df.where("not coalesce(verified, false)"), folder, KEY, coded="site", shared="species")


def save_dataset(spark, data_dir):
    """Save the dataset as a new version and read it back."""
    target = output_path(spark, "saved_specimens", data_dir)
    save_table(load(spark, data_dir), target)
    return load_table(spark, target)


def export_dataset_csv(spark, data_dir):
    """Export the dataset as CSV lines, written as text part files."""
    lines = csv_lines(load(spark, data_dir), KEY)
    write_csv_lines(lines, f"{output_path(spark, 'specimens_csv', data_dir)}/{uuid.uuid4().hex}")
    return lines


def refresh_metadata_document(df: DataFrame, key: str | None = None) -> DataFrame:
    """The catalog document of a dataset: shape, columns, type names and role lists."""
    from tablewright.schema import stored_type_name

    fields = data_fields(df, key)
    n_rows = df.count()
    dtypes = [(f.name, stored_type_name(f.dataType)) for f in fields]
    numerical = [n for n, t in dtypes if t not in ("object", "bool")]
    categorical = [n for n, t in dtypes if t in ("object", "bool")]
    return df.sparkSession.createDataFrame(
        [(n_rows, len(fields), n_rows * len(fields), [n for n, _ in dtypes],
          [{"column": n, "dtype": t} for n, t in dtypes], numerical, categorical)],
        "n_rows bigint, n_columns bigint, n_values bigint, column_list array<string>, "
        "column_datatypes array<struct<column:string,dtype:string>>, numerical_column_list array<string>, "
        "categorical_column_list array<string>",
    )
