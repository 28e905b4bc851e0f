"""Text helpers that respect Turkish case rules and count code points."""

from __future__ import annotations

from collections.abc import Sequence
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aqualake.labels import TARIFFS


def turkish_lower(s: Column) -> Column:
    """Lower-case by Turkish rules: 'İ' becomes 'i' and 'I' becomes 'ı'."""
    return F.lower(F.translate(s, "İI", "iı"))


def strip_outer_space(s: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def single_spaced(s: Column) -> Column:
    """Without outer white space, as Unicode defines it, and with one space for each inner run of it."""
    return F.trim(F.regexp_replace(s, r"(?U)\s+", " "))


def composed(s: Column) -> Column:
    """Text in composed Unicode form (NFC), which Spark has no function for; NULL stays NULL."""

    def compose(texts: pa.Array) -> pa.Array:
        return pa.array([text and normalize("NFC", text) for text in texts.to_pylist()], pa.string())

    return F.arrow_udf(compose, "string")(s)


def canonical_label(s: Column, labels: Sequence[str] = TARIFFS) -> Column:
    """The label ``s`` stands for after trimming and Turkish lower-casing, or NULL."""
    key = turkish_lower(strip_outer_space(s))
    expr = F.lit(None).cast("string")
    for label in reversed(labels):
        expr = F.when(key == F.lit(label.lower()), F.lit(label)).otherwise(expr)
    return expr


def code_points(s: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(s)
