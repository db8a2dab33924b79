"""Column expressions for demand transforms, demand tiers and the rain flag."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.functions.columns import ColumnOrName, as_column

# Inclusive lower bounds of demand tiers 2 to 6, in trips per hour.
TIER_LIMITS = (25, 75, 150, 350, 750)


def rain_flag(precipitation: ColumnOrName) -> Column:
    """Return 1 if precipitation is positive, else 0 (including null and NaN)."""
    amount = as_column(precipitation)
    return F.when((amount > 0) & ~F.isnan(amount), 1).otherwise(0)


def log_target(trips: ColumnOrName) -> Column:
    """Log-transform the tree models' target so that high-volume zones do not dominate training."""
    return F.log1p(trips)


def from_log_target(log_prediction: ColumnOrName) -> Column:
    """Convert a tree model's log-scale prediction back to a trip count."""
    return F.expm1(log_prediction)


def clip_at_zero(trips: ColumnOrName) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    trips = as_column(trips)
    return F.when(trips < 0, 0).otherwise(trips)


def round_prediction(trips: ColumnOrName) -> Column:
    """Round a prediction half to even and clip it at 0 for publishing."""
    return clip_at_zero(F.rint(trips)).cast("bigint")


def demand_tier(trips: ColumnOrName) -> Column:
    """Return the demand tier (1 to 6) used to colour a zone on the map. Null demand is tier 1."""
    trips = as_column(trips)
    tier = F.lit(1)
    for tier_number, threshold in enumerate(TIER_LIMITS, start=2):
        tier = F.when(trips >= threshold, tier_number).otherwise(tier)
    return tier
