"""Closed-form statistics evaluated on small, already aggregated results."""


from __future__ import annotations

import math


def interpolate(lo_value: float, hi_value: float, position: float) -> float:
    """Linear interpolation between order statistics at floor and ceil of ``position``."""
    frac = position - math.floor(position)
    if frac == 0 or lo_value == hi_value:
        return lo_value
    return lo_value + (hi_value - lo_value) * frac
