"""Spark jobs that turn stored pages of a doctors' directory into tables for comparing surgeries."""

__version__ = "0.1.0"
