"""Domain constants and rule presets.

The values here define what the cleaning, flagging and download rules mean, so
they are stated once and passed to operators as arguments with these defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The four pollutants the pipeline keeps, in the order output columns use.
POLLUTANTS: tuple[str, ...] = ("no2", "o3", "pm10", "pm25")

# WHO daily limits in µg/m³; a reading strictly above its limit is an exceedance.
WHO_DAILY_LIMITS: dict[str, float] = {"pm25": 15.0, "pm10": 45.0, "no2": 25.0, "o3": 100.0}

# Physically plausible daily means in µg/m³, inclusive on both ends.
PHYSICAL_LIMITS: dict[str, tuple[float, float]] = {
    "pm25": (0.0, 1000.0),
    "pm10": (0.0, 2000.0),
    "no2": (0.0, 2000.0),
    "o3": (0.0, 500.0),
}

# Season labels (Polish, as the published outputs use them) by calendar month.
# December belongs to the winter it starts and keeps its own calendar year.
SEASON_LABELS: dict[int, str] = {
    12: "Zima", 1: "Zima", 2: "Zima",
    3: "Wiosna", 4: "Wiosna", 5: "Wiosna",
    6: "Lato", 7: "Lato", 8: "Lato",
    9: "Jesień", 10: "Jesień", 11: "Jesień",
}
WINTER_MONTHS: tuple[int, ...] = (12, 1, 2)
SUMMER_MONTHS: tuple[int, ...] = (6, 7, 8)

# European bounding box for station coordinates, inclusive.
LAT_RANGE: tuple[float, float] = (34.0, 72.0)
LON_RANGE: tuple[float, float] = (-25.0, 45.0)

# Study window of the cleaned readings, inclusive.
DATE_WINDOW: tuple[dt.date, dt.date] = (dt.date(2022, 1, 1), dt.date(2025, 12, 31))

IQR_MULTIPLIER: float = 3.0
CAP_QUANTILE: float = 0.995
STANDARD_UNIT: str = "µg/m³"
# µg/m³ in one ppm of a gas at 25 °C and 1013 hPa.
PPM_TO_MICROGRAMS: dict[str, float] = {"no2": 1880.0, "o3": 1960.0}

# API parameter ids of wanted sensors: the European download asks for µg/m³
# sensors, the older three-country preset for the ppm gas sensors.
EUROPE_PARAMETER_IDS: dict[int, str] = {2: "pm25", 1: "pm10", 5: "no2", 3: "o3"}
CSV_PARAMETER_IDS: dict[int, str] = {2: "pm25", 1: "pm10", 7: "no2", 10: "o3"}

STATIONS_PER_COUNTRY: int = 50

# Declared-count fallbacks when meta.found cannot be parsed.
FOUND_FALLBACK: dict[str, int] = {"locations": 9999, "days": 9999999}

# The seven columns that describe a station wherever it is repeated.
STATION_COLUMNS: tuple[str, ...] = (
    "location_id", "station_name", "city", "country_code", "country_name", "latitude", "longitude",
)
READING_COLUMNS: tuple[str, ...] = ("date", *STATION_COLUMNS, "parameter", "value", "unit")


@dataclass(frozen=True)
class CleaningRules:
    """Rules of a measurement cleaning run.

    ``normalize_first`` decides whether the parameter allow-list sees the
    lower-cased, stripped name (v2) or the raw text (v1, which therefore drops
    ``" PM25 "``).  ``date_window`` is ``None`` for v1.  ``who_flag`` adds the
    ``above_who`` column.
    """

    name: str = "v2"
    parameters: tuple[str, ...] = POLLUTANTS
    normalize_first: bool = True
    date_window: tuple[dt.date, dt.date] | None = DATE_WINDOW
    physical_limits: dict[str, tuple[float, float]] = field(default_factory=lambda: dict(PHYSICAL_LIMITS))
    iqr_multiplier: float = IQR_MULTIPLIER
    who_limits: dict[str, float] = field(default_factory=lambda: dict(WHO_DAILY_LIMITS))
    who_flag: bool = True


V2 = CleaningRules()
V1 = CleaningRules(name="v1", normalize_first=False, date_window=None, who_flag=False)


@dataclass(frozen=True)
class DownloadPreset:
    """Which landed pages a download run turns into stations and readings."""

    name: str
    country_flag: str
    parameter_ids: dict[int, str]
    date_window: tuple[dt.date, dt.date] | None
    stations_per_country: int = STATIONS_PER_COUNTRY
    monitor: bool = True


EUROPE = DownloadPreset("europe", "europe", dict(EUROPE_PARAMETER_IDS), None)
CSV_PRESET = DownloadPreset(
    "csv", "csv_preset", dict(CSV_PARAMETER_IDS), (dt.date(2022, 1, 1), dt.date(2023, 12, 31))
)
