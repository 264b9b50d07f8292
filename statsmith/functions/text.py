"""Text functions: recoding, header clean-up and delimited-line splitting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from statsmith.presets import GENDER_SPELLINGS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, mapping: Mapping[str, str], unmatched: str = "null", default: str | None = None) -> Column:
    """Map codes to labels with a literal map.

    ``unmatched`` says what an unknown code gives: ``'keep'`` the code,
    ``'null'`` null, ``'default'`` the ``default`` value.
    """
    x = _col(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), x)
    if unmatched == "keep":
        return F.coalesce(looked_up, x)
    if unmatched == "default":
        return F.coalesce(looked_up, F.lit(default))
    return looked_up


def recode_gender(c: Column | str) -> Column:
    """Male/Female from delivered spellings, ignoring case and blanks; else null."""
    return recode(F.lower(F.trim(_col(c))), GENDER_SPELLINGS)


def strip_line(c: Column | str) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(_col(c), "^\ufeff", ""), "\r$", "")


def split_delimited(line: Column | str, sep: Column | str) -> Column:
    """Split one CSV line into fields, honouring double-quoted separators.

    A separator counts only when an even number of quotes follows it.  Quotes
    around a field are removed and doubled quotes inside are unescaped.  The
    separator may differ per row (``','`` or ``';'``).
    """
    text = _col(line)
    s = _col(sep)
    comma = F.split(text, ',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    semi = F.split(text, ';(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    fields = F.when(s == F.lit(";"), semi).otherwise(comma)
    return F.transform(
        fields,
        lambda f: F.when(
            f.rlike('^".*"$'), F.regexp_replace(F.regexp_extract(f, '^"(.*)"$', 1), '""', '"')
        ).otherwise(f),
    )


def path_kind(c: Column | str) -> Column:
    """Kind folder of a landed path such as ``landing/<kind>/<year>/file``."""
    return F.regexp_extract(_col(c), r"^landing/([^/]+)/", 1)


def path_year(c: Column | str) -> Column:
    """Year folder of a landed path such as ``landing/<kind>/<year>/file``."""
    return F.regexp_extract(_col(c), r"^landing/[^/]+/([0-9]{4})/", 1).try_cast("int")


def clean_header_name(c: Column | str, renames: Mapping[str, str]) -> Column:
    """Trim, turn each run of blanks into one '_', then apply a rename map."""
    name = F.regexp_replace(F.trim(_col(c)), r"\s+", "_")
    return recode(name, renames, unmatched="keep")
