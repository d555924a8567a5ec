"""Detection settings and their defaults."""

import math
import re
from dataclasses import dataclass, fields

# Minutes between a cat leaving the box and the cleaning cycle, used when the account has no configured delay.
DEFAULT_CYCLE_DELAY = 8

# Spike window format, such as '90 minutes' or '1 hour', and the number of seconds per unit.
WINDOW_PATTERN = "([1-9][0-9]{0,3}) (minute|hour)s?"
WINDOW_UNIT_SECONDS = {"minute": 60, "hour": 3600}


@dataclass(frozen=True)
class Settings:
    """Detection thresholds. All numeric values must be finite and positive.

    Attributes:
        lookback_days: days of history used by the weight, trend and duration rules.
        weight_drop_threshold: maximum normal weight loss, in pounds, between the halves of the lookback period.
        weight_stddev_multiplier: standard deviations beyond which a weight reading is an outlier.
        spike_window: duration of the windows in which visits are counted.
        spike_visit_threshold: maximum normal number of visits in one window.
        usage_increase_threshold: maximum normal daily increase in visits per day.
        duration_stddev_multiplier: standard deviations beyond which a visit duration is anomalous.
        daily_usage_threshold: number of visits on a typical day.
    """

    lookback_days: int = 6
    weight_drop_threshold: float = 0.5
    weight_stddev_multiplier: float = 2.0
    spike_window: str = "2 hours"
    spike_visit_threshold: int = 3
    usage_increase_threshold: float = 0.5
    duration_stddev_multiplier: float = 2.0
    daily_usage_threshold: int = 4

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if not _is_valid(value, field.type):
                raise ValueError(f"invalid setting {field.name}: {value!r}")

    @property
    def spike_window_seconds(self) -> int:
        amount, unit = re.fullmatch(WINDOW_PATTERN, self.spike_window).groups()
        return int(amount) * WINDOW_UNIT_SECONDS[unit]


def _is_valid(value: object, expected_type: type) -> bool:
    if expected_type is str:
        return isinstance(value, str) and bool(re.fullmatch(WINDOW_PATTERN, value))
    return type(value) in (int, expected_type) and 0 < value < math.inf


DEFAULTS = Settings()
