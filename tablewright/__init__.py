"""tablewright: profile, clean and feature-engineer tables with Spark.

Every operator is a function from DataFrame to DataFrame built from native
Spark expressions, so that Catalyst can push filters and projections into the
scan and the work runs distributed. Operators chain with ``DataFrame.transform``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
