"""Constants and default settings shared by all layers."""

from dataclasses import dataclass
from datetime import datetime

DEFAULT_MISSION = "lunar_survey"
DEFAULT_WINDOW_HOURS = 6

# Ephemeris requests always target the Moon relative to the Earth.
TARGET_BODY = "moon"
CENTER = "earth"

VECTOR_ENDPOINT = "vectors"
# Coronal mass ejections, solar flares, geomagnetic storms, interplanetary shocks and solar proton events.
EVENT_TYPES = ("CME", "FLR", "GST", "IPS", "SEP")
ENDPOINTS = (VECTOR_ENDPOINT, *EVENT_TYPES)

FINAL_STATUSES = ("succeeded", "failed", "skipped")
RUN_STATUSES = ("started", *FINAL_STATUSES)

# Approximate aggregates: 2^14 HyperLogLog registers use at most 16 kB and give a standard error of 0.8%.
# The relative rank error of a quantile is at most 1 / accuracy.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1_000


@dataclass(frozen=True)
class Settings:
    """Pipeline settings: the lake path, the mission for responses without one, and the nearby-event window.

    A run ingests vector responses and only the event responses in `event_types`. Rows are stamped with
    `processed_at`, which defaults to the current time. If `database` is set, its dashboard tables are refreshed.
    """

    lake: str
    default_mission: str = DEFAULT_MISSION
    window_hours: int = DEFAULT_WINDOW_HOURS
    event_types: tuple[str, ...] = EVENT_TYPES
    processed_at: datetime | None = None
    database: str | None = None

    def __post_init__(self) -> None:
        if not self.default_mission:
            raise ValueError("default_mission must not be empty")
        if self.window_hours < 0:
            raise ValueError(
                f"window_hours must not be negative, got {self.window_hours}"
            )
        if unknown_types := set(self.event_types) - set(EVENT_TYPES):
            raise ValueError(
                f"The event types are {EVENT_TYPES}, got {sorted(unknown_types)}"
            )
