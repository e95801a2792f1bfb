"""Circular statistics for wind direction, as built-in column expressions.

Directions are degrees on a circle, so they are averaged through their unit vectors:
X = mean cos, Y = mean sin, mean direction = atan2(Y, X) folded into [0, 360). The mean
resultant length R = sqrt(X^2 + Y^2) lies in 0..1; the circular variance is 1 - R. The
spread interval uses the circular standard deviation sqrt(-2 ln R), with R clamped to
[1e-6, 1] and the result capped at 180 degrees; it runs clockwise from low to high, so
low > high when it crosses north. Both averages are plain `avg` aggregates, so Spark can
combine them map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clamp range of R before the logarithm, and the cap of the spread in degrees.
R_FLOOR, R_CEIL, SD_CAP_DEGREES = 1e-6, 1.0, 180.0


def fold_degrees(c: Column) -> Column:
    """Degrees folded into [0, 360); never negative, unlike `%`."""
    m = F.pmod(c, F.lit(360.0))
    return F.when(m >= 360.0, m - 360.0).otherwise(m)


def direction_of(sin_mean: Column, cos_mean: Column) -> Column:
    """Angle in [0, 360) of the vector (cos_mean, sin_mean); null when either is null."""
    return fold_degrees(F.degrees(F.atan2(sin_mean, cos_mean)))


def mean_sin(angle_deg: Column) -> Column:
    return F.avg(F.sin(F.radians(angle_deg)))


def mean_cos(angle_deg: Column) -> Column:
    return F.avg(F.cos(F.radians(angle_deg)))


def resultant_length(x: Column, y: Column) -> Column:
    return F.hypot(x, y)


def circular_sd_degrees(r: Column) -> Column:
    """Circular standard deviation in degrees, from a mean resultant length."""
    clamped = F.least(F.greatest(r, F.lit(R_FLOOR)), F.lit(R_CEIL))
    sd = F.least(F.degrees(F.sqrt(-2.0 * F.log(clamped))), F.lit(SD_CAP_DEGREES))
    return F.when(r.isNotNull(), sd)


def circular_summary(x: Column, y: Column, prefix: str) -> list[Column]:
    """`{prefix}_low, _high, _mean, _var` from the mean cos `x` and mean sin `y`."""
    r = resultant_length(x, y)
    mean = direction_of(y, x)
    sd = circular_sd_degrees(r)
    return [
        fold_degrees(mean - sd).alias(f"{prefix}_low"),
        fold_degrees(mean + sd).alias(f"{prefix}_high"),
        mean.alias(f"{prefix}_mean"),
        (F.lit(1.0) - r).alias(f"{prefix}_var"),
    ]


def circular_distance(a: Column, b: Column) -> Column:
    """Shortest angle in degrees between two directions."""
    d = F.pmod(a - b, F.lit(360.0))
    return F.least(d, F.lit(360.0) - d)
