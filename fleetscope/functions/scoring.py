"""Health scores, threshold alerts and status flags as native column expressions.

All limits are strict (a value exactly on a limit is fine) and a null measure
earns no penalty and raises no alert: ``null > limit`` is null, and
``coalesce(..., false)`` turns it into "no".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.settings import (
    ALERT_HIGH_ENGINE_LOAD,
    ALERT_HIGH_RPM,
    ALERT_SPEEDING,
    DEFAULT_LIMITS,
    DEFAULT_TIERS,
    Limits,
    TieredLimits,
)


def _above(col: str, limit: float) -> Column:
    return F.coalesce(F.col(col) > F.lit(limit), F.lit(False))


def health_score(limits: Limits = DEFAULT_LIMITS, speed: str = "speed", rpm: str = "rpm",
                 engine_load: str = "engine_load") -> Column:
    """From 100, subtract a flat penalty per broken limit and for idling; floor 0."""
    idling = F.coalesce((F.col(speed) == F.lit(0.0)) & (F.col(rpm) > F.lit(limits.idle_rpm)), F.lit(False))
    penalty = (
        F.when(_above(speed, limits.speed), limits.speed_penalty).otherwise(0)
        + F.when(_above(rpm, limits.rpm), limits.rpm_penalty).otherwise(0)
        + F.when(_above(engine_load, limits.engine_load), limits.load_penalty).otherwise(0)
        + F.when(idling, limits.idle_penalty).otherwise(0)
    )
    return F.greatest(F.lit(0), F.lit(100) - penalty).cast("int")


def tiered_health_score(tiers: TieredLimits = DEFAULT_TIERS, speed: str = "speed", rpm: str = "rpm",
                        engine_load: str = "engine_load") -> Column:
    """From 100, subtract the worst tier reached by each measure; floor 0."""

    def tier(col: str, critical: float, warning: float, critical_penalty: int, warning_penalty: int) -> Column:
        return (
            F.when(_above(col, critical), critical_penalty)
            .when(_above(col, warning), warning_penalty)
            .otherwise(0)
        )

    penalty = (
        tier(speed, tiers.speed_critical, tiers.speed_warning, tiers.speed_critical_penalty,
             tiers.speed_warning_penalty)
        + tier(rpm, tiers.rpm_critical, tiers.rpm_warning, tiers.rpm_critical_penalty, tiers.rpm_warning_penalty)
        + tier(engine_load, tiers.load_critical, tiers.load_warning, tiers.load_critical_penalty,
               tiers.load_warning_penalty)
    )
    return F.greatest(F.lit(0), F.lit(100) - penalty).cast("int")


def alert_names(limits: Limits = DEFAULT_LIMITS, speed: str = "speed", rpm: str = "rpm",
                engine_load: str = "engine_load") -> Column:
    """Array of the alerts a reading raises, in a fixed order; empty when none."""
    return F.array_compact(
        F.array(
            F.when(_above(speed, limits.speed), F.lit(ALERT_SPEEDING)),
            F.when(_above(rpm, limits.rpm), F.lit(ALERT_HIGH_RPM)),
            F.when(_above(engine_load, limits.engine_load), F.lit(ALERT_HIGH_ENGINE_LOAD)),
        )
    )


def is_active(speed: str = "speed") -> Column:
    """The vehicle is moving: speed strictly above 0."""
    return _above(speed, 0.0)


def is_high_rpm(limits: Limits = DEFAULT_LIMITS, rpm: str = "rpm") -> Column:
    return _above(rpm, limits.rpm)


def is_high_load(limits: Limits = DEFAULT_LIMITS, engine_load: str = "engine_load") -> Column:
    return _above(engine_load, limits.engine_load)


def is_overspeed(limits: Limits = DEFAULT_LIMITS, speed: str = "speed") -> Column:
    return _above(speed, limits.speed)
