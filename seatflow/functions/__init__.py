"""Column expressions shared by the jobs. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Inside a fold step an intermediate result referenced many times would
    otherwise be copied into every reference, growing the expression tree.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
