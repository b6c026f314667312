"""Settings of the enrichment: phase switches and window lengths."""

from __future__ import annotations

from dataclasses import dataclass

TRANSFORMATION_VERSION = "2.0.0"


@dataclass(frozen=True)
class TransformConfig:
    """Phase switches and window lengths. Column names stay fixed when lengths change."""

    enable_time_series: bool = True
    enable_sector_analysis: bool = True
    enable_risk_metrics: bool = True
    short_window: int = 7          # ma_7, volume_ma_7, volatility_7
    long_window: int = 30          # ma_30
    volatility_window: int = 30    # volatility_30
    rsi_window: int = 14           # rsi_14
    min_history: int = 7           # a series shorter than this gets no indicators
    min_risk_history: int = 5      # a series shorter than this gets no risk figures
    periods_per_year: int = 252    # annualises the Sharpe ratio
    var_quantile: float = 0.05     # value at risk level
