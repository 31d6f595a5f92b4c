"""Normalize manually entered tag names, such as ``12#负载率(%)``, to metric names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

# Equipment codes and units: printable ASCII other than space and the double quote, plus full-width "!".
_CODES = r"[\x21\x23-\x7E！]"
# Full-width brackets and comma, which separate words.
_SEPARATORS = "（），"
# The lookbehind avoids rescanning a long run of inner whitespace from each of its positions.
_OUTER_SPACE = r"(?U)\A\s+|(?<!\s)\s++\z"


def strip_name_codes(name: Column) -> Column:
    """Remove equipment codes, phase letters, units and ASCII punctuation."""
    return regexp_replace(name, _CODES, "")


def normalize_metric_name(name: Column) -> Column:
    """Extract the metric from a tag name. An all-ASCII name yields the empty string, which is a valid metric."""
    cleaned_name = translate(
        strip_name_codes(name), _SEPARATORS, " " * len(_SEPARATORS)
    )
    return regexp_replace(cleaned_name, _OUTER_SPACE, "")
