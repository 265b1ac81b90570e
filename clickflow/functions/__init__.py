"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation.
"""

from clickflow.functions.text import decode_utf8, log_split, strip_controls
from clickflow.functions.times import floor_to_seconds, utc_date

__all__ = ["decode_utf8", "log_split", "strip_controls", "floor_to_seconds", "utc_date"]
