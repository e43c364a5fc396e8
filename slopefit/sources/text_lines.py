"""Strict parsing of a numeric matrix from comma-separated lines."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from slopefit.errors import InvalidInputError
from slopefit.functions.checks import all_finite

USED = "used"
SKIPPED = "skipped"
MALFORMED = "malformed"

# Stricter than a cast, which would also accept `NaN`, `.5` and `1.5d`. Possessive quantifiers
# prevent backtracking, so matching takes linear time on very long lines.
_NUMBER = r"[+-]?+[0-9]++(?:[.][0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_PADDING = r"[ \t\r]*+"


def _build_line_pattern(fields: list[str]) -> str:
    """Build a regex that matches a full line with exactly these fields."""
    return r"\A" + ",".join(f"{_PADDING}{field}{_PADDING}" for field in fields) + r"\z"


def parse_lines(
    lines_df: DataFrame, schema: str, text_col: str = "raw_text"
) -> DataFrame:
    """Parse each line into one column per field of a numeric `schema`, plus a `status` column.

    A line is `used` if it has exactly the schema's fields and each is a finite number in decimal or
    scientific notation. Null lines, blank lines and headers are `skipped`; the rest are
    `malformed`. The parsed values are only valid for `used` lines.
    """
    struct = StructType.fromDDL(schema)
    if not all(isinstance(field.dataType, NumericType) for field in struct):
        raise InvalidInputError(f"every field of a matrix must be numeric: {schema}")
    text = F.col(text_col)
    is_well_formed = text.rlike(_build_line_pattern([_NUMBER] * len(struct)))
    is_header = text.rlike(
        _build_line_pattern([re.escape(name) for name in struct.names])
    )
    is_blank = text.isNull() | text.rlike(_build_line_pattern([""]))
    values = {
        field.name: F.get("_fields", position).try_cast(field.dataType)
        for position, field in enumerate(struct)
    }
    status = (
        F.when(all_finite(values), USED)
        .when(is_blank | is_header, SKIPPED)
        .otherwise(MALFORMED)
    )
    # Exploding a one-element array preserves the row and stops Spark from inlining the regex match
    # into every expression and filter that uses a field.
    fields = F.explode(F.array(F.when(is_well_formed, F.split(text, ","))))
    parsed_df = (
        lines_df.withColumn("_fields", fields).withColumns(values).drop("_fields")
    )
    return parsed_df.withColumn("status", status)
