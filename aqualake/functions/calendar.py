"""Calendar parts, month names, seasons and month labels as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqualake.labels import MONTH_NAMES, SEASON_OF_MONTH, SEASONAL_FACTORS


def _by_month(values: Sequence, month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), month)


def month_name(month: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Localised name of a month number 1-12."""
    return _by_month(names, month)


def season(month: Column, seasons: Sequence[str] = SEASON_OF_MONTH) -> Column:
    """Meteorological season of a month number 1-12."""
    return _by_month(seasons, month)


def seasonal_factor(month: Column, factors: Sequence[float] = SEASONAL_FACTORS) -> Column:
    """Seasonal factor of a month number 1-12, as an exact decimal."""
    return F.element_at(F.array(*[F.lit(str(f)).cast("decimal(4,2)") for f in factors]), month)


def year_month(day: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(day, "yyyy-MM")


def calendar_columns(day: Column) -> dict[str, Column]:
    """year, month, month_name, quarter and season of a date."""
    m = F.month(day)
    return {
        "year": F.year(day),
        "month": m,
        "month_name": month_name(m),
        "quarter": F.quarter(day),
        "season": season(m),
    }


def to_temporal(value: Column, kind: str = "date", fmt: str | None = None) -> Column:
    """Coerce text or timestamps to a ``date`` or a ``timestamp_ntz``; NULL stays NULL.

    Text that does not parse raises under ANSI mode, as a bad date should.
    """
    if kind == "date":
        return F.to_date(value, fmt) if fmt else F.to_date(value)
    if kind == "timestamp":
        return F.to_timestamp_ntz(value, F.lit(fmt)) if fmt else F.to_timestamp_ntz(value)
    raise ValueError("kind must be 'date' or 'timestamp'")
