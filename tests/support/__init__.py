"""Shared test utilities: synthetic rows, Python reference models of jobs, and comparison helpers."""
