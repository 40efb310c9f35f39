"""Helpers to avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that it is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter on it, but does not inline generators.
    """
    return explode(array(expr))
