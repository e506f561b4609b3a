"""Scalar functions.

Unless a signature says otherwise, these take and return Spark SQL expression strings. They can be nested and
used in both ``selectExpr`` and ``spark.sql``, and a wide projection needs only one JVM call per column.
"""
