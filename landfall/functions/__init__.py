"""Scalar expressions for strings, timestamps, numbers, encodings and JSON.

These functions take and return Spark SQL strings, so the same definition works in ``selectExpr``,
``where`` and view DDL. A projection of forty converted columns also needs only one JVM call,
whereas building the equivalent ``Column`` tree takes thousands.
"""
