"""Predicates that distinguish finite numbers from null, NaN and infinity."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def all_finite(columns: Iterable[Column | str]) -> Column:
    """Check whether all given columns are finite. The result is never null."""
    return reduce(and_, map(is_finite, columns))


def elements_finite(array: Column | str) -> Column:
    """Check whether an array is non-null and all its elements are finite. The result is never null.

    Unlike `forall`, the functions used here support codegen. `array_contains` returns null rather
    than false if the array has a null element, so those arrays are rejected too.
    """
    neg_inf = F.lit(-math.inf).cast("float")
    no_neg_inf_or_null = F.array_contains(array, neg_inf).eqNullSafe(False)
    no_pos_inf_or_nan = F.coalesce(F.array_max(array) < math.inf, F.lit(True))
    return no_neg_inf_or_null & no_pos_inf_or_nan
