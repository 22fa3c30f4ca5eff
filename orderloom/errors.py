"""Exceptions that identify missing or invalid input."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class InputError(Exception):
    """An input is missing or invalid."""


class MissingTableError(InputError):
    """A required table is missing or was only partially written."""


class MissingColumnError(InputError):
    """A table lacks a required column."""

    def __init__(self, table: str, column: str):
        super().__init__(f"Table '{table}' lacks the required column '{column}'")


class EmptyWarehouseError(InputError):
    """A report requires orders, but the warehouse has none."""


# Exceptions from reading or writing a single table, caught by jobs that report the failure and continue with the rest.
TABLE_FAILURES = (InputError, PySparkException, Py4JJavaError)
