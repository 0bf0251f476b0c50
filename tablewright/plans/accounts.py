"""Audits of portal accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table


def login_key(email):
    """An e-mail as the login compares it: trimmed and lower-cased."""
    return F.lower(F.trim(email))


def email_clashes(accounts: DataFrame) -> DataFrame:
    """Accounts whose e-mail equals another account's once case and outer spaces are ignored.

    One row per such account, with the shared login key, how many accounts share
    it, and the least account id among them (the one a login would most likely
    reach first). Grouping is an aggregation joined back, so a key shared by very
    many accounts is counted map-side.
    """
    keyed = accounts.select("id", "email", login_key(F.col("email")).alias("login_key"))
    shared = keyed.groupBy("login_key").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.min("id").alias("first_id")).where(F.col("n_accounts") > 1)
    return keyed.join(shared, "login_key").select("id", "email", "login_key", "n_accounts", "first_id")


def account_email_clashes(spark, data_dir):
    """Accounts that share a login e-mail with another account."""
    return email_clashes(read_table(spark, data_dir, "accounts"))
