"""Predicates and aggregates for nullable columns."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in col_names))


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(col), lit(0))
