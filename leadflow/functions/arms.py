"""Experiment arms, their names, and the sales channel each arm implies."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The three trial arms with their draw weights, in cumulative order.
ARMS = ("Business_Sales", "Online", "Control")
DEFAULT_WEIGHTS = (0.4, 0.4, 0.2)
DEFAULT_SEED = 42
# Default arm of every lead before the trial assigns one.
DEFAULT_ARM = "Business_Sales"
# Arms allowed to receive a promotion.
PROMO_ARMS = ("Online", "Business_Sales")

# Sales channel written back to the CRMs for each arm.
ARM_CHANNEL = {"Business_Sales": "Sales", "Online": "Sales", "Control": "Sales", "Test": ""}


def lookup(mapping: dict, key: Column) -> Column:
    """``mapping[key]`` as a column; unknown keys give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def channel_for(arm: Column, mapping: dict | None = None) -> Column:
    return lookup(mapping or ARM_CHANNEL, arm)


def draw_unit(seed: int, agency: Column, key: Column) -> Column:
    """A deterministic value in [0, 1) per (seed, agency, email key).

    The first eight hex digits of MD5("seed|agency|email") read as an unsigned
    32-bit integer over 2^32.  It depends on nothing but the three inputs, so
    arms survive repartitioning, reruns and appends.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), agency, key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def arm_from_unit(u: Column, arms=ARMS, weights=DEFAULT_WEIGHTS) -> Column:
    """Pick the arm whose cumulative weight interval holds ``u``."""
    expr = None
    total = 0.0
    for arm, w in zip(arms[:-1], weights[:-1]):
        total += w
        expr = (F.when(u < F.lit(total), F.lit(arm)) if expr is None
                else expr.when(u < F.lit(total), F.lit(arm)))
    return expr.otherwise(F.lit(arms[-1])) if expr is not None else F.lit(arms[-1])
