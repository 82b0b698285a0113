"""Evaluate a sub-result once and use it several times inside one Column expression.

Column expressions are trees, so a value used in several branches of a ``when`` chain is
copied into each branch, and long chains over copies grow generated code past the JVM's
method size limits.  ``let`` binds the value to a lambda variable instead: the value is
computed once per row and each use is a plain variable read.
"""

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once; ``value`` is usually a struct of parts."""
    return F.element_at(F.transform(F.array(value), body), 1)
