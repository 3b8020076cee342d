"""Thresholds, prices and policies used by the operators.

Every number that decides a label, an alert or a money figure lives here in a
frozen dataclass, so a farm can override one without touching operator code.
The defaults are the values the monitoring application ships with.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ClimateLimits:
    """Over-limit rules for climate readings (alerts, incidents, warnings)."""

    heat_celsius: float = 32.0  # temperature strictly above this is heat stress
    ammonia_ppm: float = 20.0  # nh3 strictly above this is an ammonia warning
    warm_celsius: float = 28.0  # status view: strictly above is 'warning'


@dataclass(frozen=True)
class StressClasses:
    """Inclusive lower edges of the acoustic stress classes, highest first."""

    high: float = 0.75
    moderate: float = 0.50
    low: float = 0.25


@dataclass(frozen=True)
class HuddleClasses:
    """Inclusive lower edges of the huddling classes used by the vision scorer."""

    clustered: float = 0.60
    partial: float = 0.35


@dataclass(frozen=True)
class StatusBands:
    """Strict thresholds used by the status views (chat bot and dashboard)."""

    stress_high: float = 0.6
    stress_elevated: float = 0.35
    huddling: float = 0.6


@dataclass(frozen=True)
class DashboardDefaults:
    """Values the coop matrix shows for a coop with no reading at all."""

    temperature: float = 24.0
    humidity: float = 55.0
    nh3_level: float = 0.0
    score: float = 0.1


@dataclass(frozen=True)
class Prices:
    """Money parameters of the financial summary (South African rand)."""

    egg_price: str = "1.83"  # revenue per egg, kept as text for exact decimals
    eggs_per_incident: int = 162  # eggs counted as protected per incident
    monthly_target: str = "59400"  # revenue target of the period
    capital_cost: str = "44300"  # cost of the installation
    standard_months: float = 7.4  # stated payback time without the system
    heat_stress_days: int = 22  # stated payback time in heat-stress days


@dataclass(frozen=True)
class Bands:
    """Frequency bands of the acoustic scorer in Hz; both ends are inclusive."""

    purr: tuple[float, float] = (50.0, 200.0)
    cluck: tuple[float, float] = (200.0, 600.0)
    alarm: tuple[float, float] = (1500.0, 4000.0)
    stress_gain: float = 2.5  # stress = min(1, gain * alarm / total)
    epsilon: float = 1e-10  # added to the band total to avoid dividing by zero
    strong_bin_share: float = 0.1  # a bin is strong above this share of the peak power


@dataclass(frozen=True)
class VisionParams:
    """Parameters of the huddling and activity scorers."""

    plane_width: float = 640.0
    plane_height: float = 480.0
    sample_size: int = 200  # at most this many detections per frame feed the index
    active_share: float = 0.6  # active when farther than this share of the median
    hash_multiplier: int = 2654435761  # Knuth's multiplicative hash for the sample order
