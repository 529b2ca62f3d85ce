"""Numeric helpers: target transform, report rounding and exact quantiles of small arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_target(c: Column | str) -> Column:
    """Models are fitted on log(1 + cases)."""
    return F.log1p(_col(c).cast("double"))


def unlog(c: Column | str) -> Column:
    """Back to the case scale with exp(p) - 1, without clipping."""
    return F.expm1(_col(c))


def report_round(c: Column | str, digits: int, mode: str = "half_even") -> Column:
    """Round for reports: 'half_even' (banker's) or 'half_up'."""
    if mode == "half_even":
        return F.bround(_col(c), digits)
    if mode == "half_up":
        return F.round(_col(c), digits)
    raise ValueError(f"unknown rounding mode {mode!r}")


def ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """scale * numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double") * scale, _col(denominator).cast("double"))


def interpolated_quantile(sorted_values: Column, q: float) -> Column:
    """Quantile of a sorted, non-empty array with linear interpolation between neighbours.

    The value at position q * (n - 1), as in the usual 'linear' definition. The
    array is small (one value per baseline year), so this stays a cheap
    expression on each row.
    """
    n = F.size(sorted_values)
    pos = (n - 1).cast("double") * q
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    v_lo = F.element_at(sorted_values, lo + 1).cast("double")
    v_hi = F.element_at(sorted_values, hi + 1).cast("double")
    return v_lo + (pos - lo) * (v_hi - v_lo)
