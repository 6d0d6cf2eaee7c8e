"""Agronomic rules as column expressions: spraying advice and chill weights.

All rules are built from ``when`` chains, so they stay inside whole-stage
code generation and apply to any number of rows at no extra shuffle.
Thresholds apply to values as the weather service delivers them (km/h for
wind, mm for rain, degrees Celsius for temperature).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spraying class codes, from best to worst.
SPRAY_CLASSES = [
    "ideal", "caution", "conditional", "unsuitable", "not_preferred",
    "forbidden", "strictly_forbidden", "unknown",
]

# Reason codes, in the order they are tested.
SPRAY_REASONS = ["best", "high_wind", "heavy_rain", "assess"]

# Arabic labels stored in the warehouse spray fact for each class code
# (the warning sign is U+26A0 U+FE0F; the last forbidden label ends in U+064B).
SPRAY_CLASS_TEXT = {
    "ideal": "✅ رش مثالي",
    "caution": "⚠️ رش بحذر",
    "conditional": "⚠️ رش بشروط",
    "unsuitable": "❌ غير مناسب",
    "not_preferred": "❌ غير مفضل",
    "forbidden": "🚫 ممنوع",
    "strictly_forbidden": "🚫 ممنوع تمامًا",
    "unknown": "غير معروف",
}

# Arabic labels stored in the warehouse spray fact for each reason code.
SPRAY_REASON_TEXT = {
    "best": "أفضل ظروف رش",
    "high_wind": "رياح شديدة تسبب فقد كامل",
    "heavy_rain": "أمطار غزيرة تغسل المبيد",
    "assess": "ظروف تحتاج تقييم",
}

# Wind limits (km/h) and rain limits (mm) of the spraying matrix.
CALM_WIND = 6.0
MODERATE_WIND = 10.0
STRONG_WIND = 15.0
LIGHT_RAIN = 1.0
HEAVY_RAIN = 5.0

# Upper bounds (inclusive, degrees Celsius) of the chill bands and the
# weight of each band; anything warmer, or NaN, weighs -1.
CHILL_BANDS = [(7.2, 1.0), (15.0, 0.5), (26.6, 0.0), (27.8, -0.5)]
CHILL_ABOVE_BANDS = -1.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spray_class(wind: str | Column = "windspeed", rain: str | Column = "precipitation") -> Column:
    """Spraying class code of an hour from its wind speed and rain.

    The first matching test wins.  Temperature and humidity play no part.
    Missing wind makes the hour ``unknown``; strong wind dominates rain; with
    moderate or calm wind an unknown rain amount is ``not_preferred``.
    NaN compares above every number, as in SQL ordering.
    """
    w, p = _col(wind), _col(rain)
    return (
        F.when(w.isNull(), F.lit("unknown"))
        .when(w > STRONG_WIND, F.lit("strictly_forbidden"))
        .when(w > MODERATE_WIND, F.lit("not_preferred"))
        .when(p.isNull(), F.lit("not_preferred"))
        .when((w <= CALM_WIND) & (p == 0), F.lit("ideal"))
        .when((w <= CALM_WIND) & (p <= LIGHT_RAIN), F.lit("caution"))
        .when(p == 0, F.lit("caution"))
        .when(p <= LIGHT_RAIN, F.lit("conditional"))
        .when(p <= HEAVY_RAIN, F.lit("unsuitable"))
        .otherwise(F.lit("forbidden"))
    )


def spray_reason(wind: str | Column = "windspeed", rain: str | Column = "precipitation") -> Column:
    """Reason code of the spraying advice, tested independently of the class."""
    w, p = _col(wind), _col(rain)
    return (
        F.when((w <= CALM_WIND) & (p == 0), F.lit("best"))
        .when(w > STRONG_WIND, F.lit("high_wind"))
        .when(p > HEAVY_RAIN, F.lit("heavy_rain"))
        .otherwise(F.lit("assess"))
    )


def _label(code: Column, table: dict[str, str]) -> Column:
    out = None
    for key, text in table.items():
        out = (F.when(code == key, F.lit(text)) if out is None else out.when(code == key, F.lit(text)))
    return out


def spray_class_text(code: Column) -> Column:
    """Stored Arabic label of a class code."""
    return _label(code, SPRAY_CLASS_TEXT)


def spray_reason_text(code: Column) -> Column:
    """Stored Arabic label of a reason code."""
    return _label(code, SPRAY_REASON_TEXT)


def chill_weight(temperature: str | Column = "temperature") -> Column:
    """Chill weight of one reading, from +1 (cold) to -1 (hot, NaN or null)."""
    t = _col(temperature)
    out = None
    for upper, weight in CHILL_BANDS:
        cond = t <= upper
        out = F.when(cond, F.lit(weight)) if out is None else out.when(cond, F.lit(weight))
    return out.otherwise(F.lit(CHILL_ABOVE_BANDS))


def floor_at_zero(total: str | Column) -> Column:
    """A day's chill total: negative sums count as zero, nothing carries over."""
    return F.greatest(_col(total), F.lit(0.0))
