"""Parameters of the surveillance pipeline.

Every year, threshold, label and model setting that the jobs use is a field
of a frozen dataclass here, so a caller can run the same code on another
country, another disease or another calendar by passing different settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PeriodRules:
    """Which notification periods are valid: years and weeks, inclusive."""

    first_year: int = 2000
    last_year: int = 2024
    first_week: int = 1
    last_week: int = 53


@dataclass(frozen=True)
class KpiSettings:
    """Years counted as the recent period of the KPI record."""

    recent_years: tuple[int, ...] = (2023, 2024)


@dataclass(frozen=True)
class ChannelSettings:
    """Endemic channel: baseline years, the year placed in the zones and the one before it."""

    baseline_years: tuple[int, ...] = (2015, 2016, 2018, 2019, 2020, 2021, 2022)
    current_year: int = 2024
    previous_year: int = 2023
    weeks: int = 52
    quantiles: tuple[float, float, float] = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class PrioritySettings:
    """Regional risk score weights and priority level cut-offs."""

    current_year: int = 2024
    previous_year: int = 2023
    weight_current: float = 50.0
    weight_total: float = 30.0
    weight_severity: float = 20.0
    # Trend shown when a region had no cases the year before but has some now.
    new_activity_trend: float = 2.0
    # Priority levels, highest first, with the lowest score that reaches each.
    levels: tuple[tuple[str, float], ...] = (("Crítico", 75.0), ("Alto", 50.0), ("Medio", 25.0))
    lowest_level: str = "Bajo"


@dataclass(frozen=True)
class ClimateSettings:
    """Which regions carry the national climate: those named, or else the ``n_regions`` with most cases.

    With ``fill_gaps``, missing climate values are estimated first.
    """

    n_regions: int = 5
    cutoff_year: int | None = None
    regions: tuple[str, ...] = ()
    fill_gaps: bool = False


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 150
    depth: int = 8
    seed: int = 42
    subset_strategy: str = "auto"
    max_bins: int | None = None  # None: a bin for every distinct training value
    # Memory for split statistics per fit; the series are short, so a small cap
    # lets several fits share one driver without running out of heap.
    max_memory_mb: int = 64


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 400
    depth: int = 3
    learning_rate: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class ForecastSettings:
    """Split, feature sets and learners of the weekly and monthly forecasts."""

    test_year: int = 2024
    weekly_lags: tuple[int, ...] = (1, 2, 4, 52)
    monthly_lags: tuple[int, ...] = (1, 2, 3, 12)
    weekly_period: int = 52
    weekly_features: tuple[str, ...] = ("semana", "sin_sem", "cos_sem", "lag1", "lag2", "lag4", "lag52")
    base_features: tuple[str, ...] = ("sin", "cos", "lag1", "lag2", "lag3", "lag12")
    climate_features: tuple[str, ...] = (
        "sin", "cos", "lag1", "lag2", "lag3", "lag12",
        "t2m", "rh2m", "prec", "prec_l1", "prec_l2", "t2m_l1", "rh_l1",
    )
    regional_features: tuple[str, ...] = (
        "sin", "cos", "lag1", "lag2", "lag3", "lag12", "t2m", "rh2m", "prec", "prec_l1", "t2m_l1",
    )
    exogenous_features: tuple[str, ...] = ("t2m", "rh2m", "prec", "prec_l1", "prec_l2")
    weekly_forest: ForestSettings = field(default_factory=ForestSettings)
    monthly_forest: ForestSettings = field(
        default_factory=lambda: ForestSettings(trees=400, depth=8, subset_strategy="all")
    )
    monthly_boosting: BoostingSettings = field(default_factory=BoostingSettings)
    walk_forward_forest: ForestSettings = field(
        default_factory=lambda: ForestSettings(trees=200, depth=8, subset_strategy="all")
    )
    walk_forward_start_year: int = 2019
    walk_forward_min_train: int = 24
    regional_forest: ForestSettings = field(
        default_factory=lambda: ForestSettings(trees=300, depth=8, subset_strategy="all")
    )
    regional_min_train: int = 24
    regional_min_test: int = 6
    holdout_fraction: float = 0.2
    holdout_seed: int = 42
    projection_horizon: int = 12
    parallel_fits: int = 8


@dataclass(frozen=True)
class RangeSettings:
    """Simulated paths behind a projection's range, and the first month from which the ranges are tested."""

    first_origin: int = 201812
    paths: int = 1000
    run_months: int = 12  # errors are drawn as runs of this many consecutive months
    quantiles: tuple[float, float, float] = (0.1, 0.5, 0.9)


@dataclass(frozen=True)
class HierarchySettings:
    """Forecast year of the hierarchy, and the weights of the newest year among which each series chooses."""

    test_year: int = 2024
    smoothing: tuple[float, ...] = (0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)


@dataclass(frozen=True)
class AlarmSettings:
    """Outbreak alarms: the judged year, the years before it that are fitted, and the share of false alarms."""

    year: int = 2024
    baseline_years: int = 7
    waves: int = 2  # yearly and half-yearly
    false_alarm_rate: float = 0.025
    outbreak_residual: float = 2.58  # weeks further above the fit count less
    max_steps: int = 30
    tolerance: float = 1e-4
    tasks: int | None = None  # None: four for each core


@dataclass(frozen=True)
class IntervalSettings:
    """Redrawn folds behind the interval of a difference between two models."""

    redraws: int = 2000
    block: int = 12
    min_folds: int = 24
    level: float = 0.95
    seed: int = 42
