"""Batch jobs, organized by subject area.

In each area, ``jobs`` contains the entry points, which take a session and a data directory. The
other modules implement the logic as DataFrame transformations. ``expected`` contains reference
DuckDB SQL for each job's result under the default settings, which the tests compare against.
"""
