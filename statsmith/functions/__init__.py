"""Column functions: each takes and returns ``pyspark.sql.Column`` values.

They stay inside whole-stage code generation; none is a Python UDF.
"""

from statsmith.functions.numbers import (
    bucketize,
    format_amount,
    format_percent,
    null_if_nan,
    parse_locale_number,
)
from statsmith.functions.text import (
    path_kind,
    recode,
    recode_gender,
    split_delimited,
    strip_line,
)
from statsmith.functions.levies import flat_levy, progressive_levy

__all__ = [
    "bucketize",
    "flat_levy",
    "format_amount",
    "format_percent",
    "null_if_nan",
    "parse_locale_number",
    "path_kind",
    "progressive_levy",
    "recode",
    "recode_gender",
    "split_delimited",
    "strip_line",
]
