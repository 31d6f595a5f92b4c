"""Business rules of the analysis and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# Metric names after tag name normalization.
LOAD_RATE = "负载率"
IMBALANCE = "三相电流不平衡"
SYSTEM_HARMONICS = "系统电流谐波"
HARMONICS = "电流谐波"
WINDING_TEMP = "绕组温度"
AMBIENT_TEMP = "环境温度"

# Maps each column of the wide transformer table to its metric.
TRANSFORMER_METRICS = {
    "load_rate": LOAD_RATE,
    "imbalance": IMBALANCE,
    "system_harmonics": SYSTEM_HARMONICS,
    "harmonics": HARMONICS,
    "winding_temp": WINDING_TEMP,
    "ambient_temp": AMBIENT_TEMP,
}

THRESHOLD_SCOPES = ("tag", "first_tag")


@dataclass(frozen=True)
class Settings:
    """All settings that affect the analysis results.

    Attributes:
        zone: IANA time zone of job dates, calendar features and curve slots.
        tag_type: Tag type to analyse; 2 is a computed measurement.
        end_inclusive: Whether a reading at midnight of the trigger date belongs to the job.
        grid_s: Timestamps are first rounded down to a multiple of this many seconds; 1 disables rounding.
        fill: Fill value for a metric that is missing when another metric of the same device has a reading.
        load_metric: Metric that measures device load, in percent.
        mask_targets: Power-quality metrics, which are not meaningful at low load.
        min_load: Load threshold below which ``mask_targets`` are masked.
        min_device_rows: A device is modelled if its aligned table has more rows than this.
        test_percent: Percentage of each series held out for testing, rounded up to whole rows.
        seed: Seed for the train/test split and the randomised models.
        min_r2: A tag is regular if its training R² is above this.
        quantiles: The two residual quantiles that separate risk levels 0, 1 and 2.
        threshold_scope: ``"tag"`` assigns risk levels using each tag's own thresholds; ``"first_tag"``
            applies the thresholds of a device's lowest regular tag id to all of its tags.
    """

    zone: str = "Asia/Shanghai"
    tag_type: int = 2
    end_inclusive: bool = False
    grid_s: int = 1
    fill: float = 0.0
    load_metric: str = LOAD_RATE
    mask_targets: tuple[str, ...] = (IMBALANCE, SYSTEM_HARMONICS, HARMONICS)
    min_load: float = 15.0
    min_device_rows: int = 100
    test_percent: int = 30
    seed: int = 42
    min_r2: float = 0.5
    quantiles: tuple[float, float] = (0.75, 0.9)
    threshold_scope: str = "tag"

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError:
            raise ValueError(
                f"zone must be an IANA time zone, not {self.zone!r}"
            ) from None
        if self.grid_s < 1:
            raise ValueError(f"grid_s must be at least 1, not {self.grid_s}")
        if not 0 < self.test_percent <= 50:
            raise ValueError(
                f"test_percent must be from 1 to 50, not {self.test_percent}"
            )
        if not 0 <= self.quantiles[0] <= self.quantiles[1] <= 1:
            raise ValueError(f"quantiles must rise within 0 to 1, not {self.quantiles}")
        if self.threshold_scope not in THRESHOLD_SCOPES:
            raise ValueError(
                f"threshold_scope must be in {THRESHOLD_SCOPES}, not {self.threshold_scope!r}"
            )


DEFAULTS = Settings()
