"""Fixed business rules of the control room, as native Spark expressions.

Null probabilities give null tiers: a missing score never falls through to
the highest or lowest tier.
"""

from pyspark.sql import Column, functions as F

from roadsense.functions.rounding import round_even

# Cause keywords and their impact points; the first keyword found wins.
IMPACT_KEYWORDS = [("rally", 5), ("festival", 4), ("vip", 3), ("construction", 2)]
# Extra points when the closure value, written as text, contains "yes".
CLOSURE_BONUS = 5
# Upper bounds (inclusive) of the impact categories; above the last is Critical.
IMPACT_CATEGORY_BOUNDS = [(2, "Low"), (5, "Moderate"), (8, "High")]
IMPACT_CATEGORY_TOP = "Critical"

# Probability cuts shared by the three tier rules: below 0.30, 0.60, 0.80, else top.
TIER_CUTS = [0.30, 0.60, 0.80]
IMPACT_LEVELS = ["LOW", "MODERATE", "HIGH", "CRITICAL"]
ALERT_LEVELS = ["GREEN", "YELLOW", "ORANGE", "RED"]
DIVERSION_PLANS = ["NO DIVERSION REQUIRED", "OPTIONAL DIVERSION",
                   "RECOMMENDED DIVERSION", "MANDATORY DIVERSION"]

# Dashboard banner: at least 0.75 critical, at least 0.50 high, else low.
BANNER_CUTS = [(0.75, "CRITICAL IMPACT"), (0.50, "HIGH IMPACT")]
BANNER_BOTTOM = "LOW IMPACT"

# Resource multiplier factors, applied in this order.
PRIORITY_FACTORS = {"high": 1.5, "medium": 1.2}
PEAK_FACTOR = 1.2
WEEKEND_FACTOR = 1.1
PLANNED_FACTOR = 1.3


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def impact_score(cause, closure, truthy: bool = False) -> Column:
    """Keyword points of the lower-cased cause plus the closure bonus.

    The bonus looks for ``yes`` in the closure value written as text, which a
    boolean (``true``/``false``) never contains; ``truthy=True`` also accepts
    ``true`` and ``1``.
    """
    text = F.lower(_c(cause))
    points = F.lit(0)
    for word, value in reversed(IMPACT_KEYWORDS):
        points = F.when(text.contains(word), F.lit(value)).otherwise(points)
    points = F.coalesce(points, F.lit(0))
    closure_text = F.lower(_c(closure).cast("string"))
    hit = closure_text.contains("yes")
    if truthy:
        hit = hit | closure_text.isin("true", "1")
    bonus = F.when(F.coalesce(hit, F.lit(False)), F.lit(CLOSURE_BONUS)).otherwise(F.lit(0))
    return (points + bonus).cast("int")


def impact_category(score) -> Column:
    s = _c(score)
    out = F.lit(IMPACT_CATEGORY_TOP)
    for bound, name in reversed(IMPACT_CATEGORY_BOUNDS):
        out = F.when(s <= bound, F.lit(name)).otherwise(out)
    return F.when(s.isNotNull(), out)


def _tier(p: Column, names) -> Column:
    out = F.lit(names[-1])
    for cut, name in reversed(list(zip(TIER_CUTS, names[:-1]))):
        out = F.when(p < cut, F.lit(name)).otherwise(out)
    return F.when(p.isNotNull() & ~F.isnan(p), out)


def impact_level(p) -> Column:
    return _tier(_c(p), IMPACT_LEVELS)


def alert_level(p) -> Column:
    return _tier(_c(p), ALERT_LEVELS)


def diversion_plan(p) -> Column:
    return _tier(_c(p), DIVERSION_PLANS)


def impact_banner(p) -> Column:
    pc = _c(p)
    out = F.lit(BANNER_BOTTOM)
    for cut, name in reversed(BANNER_CUTS):
        out = F.when(pc >= cut, F.lit(name)).otherwise(out)
    return F.when(pc.isNotNull() & ~F.isnan(pc), out)


def resource_multiplier(priority, is_peak_hour, is_weekend, event_type) -> Column:
    """Product of the priority, peak, weekend and planned factors, to 2 places."""
    pr = F.lower(_c(priority))
    m = F.when(pr == "high", F.lit(PRIORITY_FACTORS["high"])) \
        .when(pr == "medium", F.lit(PRIORITY_FACTORS["medium"])).otherwise(F.lit(1.0))
    m = m * F.when(_c(is_peak_hour) == 1, F.lit(PEAK_FACTOR)).otherwise(F.lit(1.0))
    m = m * F.when(_c(is_weekend) == 1, F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    m = m * F.when(F.lower(_c(event_type)) == "planned", F.lit(PLANNED_FACTOR)).otherwise(F.lit(1.0))
    return round_even(m, 2)
