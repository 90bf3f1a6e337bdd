"""The canonical reading schema: field names, roll-up rules and header keywords.

The registry is an immutable tuple passed to operators as an argument, so a
caller can add a field or change a rule without touching global state.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import Enum


class Rule(str, Enum):
    """How a column is rolled up when readings are grouped."""

    KEY = "key"
    SUM = "sum"
    MEAN = "mean"
    COUNT = "count"
    FIRST = "first"


@dataclass(frozen=True)
class Field:
    """One canonical column.

    ``keywords`` are matched as substrings of the lower-cased vendor header;
    ``excludes`` veto a match; ``requires`` must also appear in the header.
    """

    name: str
    required: bool
    rule: Rule
    unit: str = ""
    keywords: tuple[str, ...] = ()
    excludes: tuple[str, ...] = ()
    requires: str | None = None
    file_type: str | None = field(default=None)


# Canonical fields in matching order; the order decides header mapping.
# Keywords are the header fragments each field answers to.
FIELDS: tuple[Field, ...] = (
    Field("timestamp", True, Rule.KEY, "datetime",
          ("time", "date", "datetime", "timestamp", "measured", "measured_on")),
    Field("source_id", True, Rule.KEY, "",
          ("id", "source", "plant", "site", "inverter", "device")),
    Field("energy", True, Rule.SUM, "kWh",
          ("energy", "kwh", "kw_h", "ac_output", "output_kwh", "generation", "value"),
          excludes=("voltage", "power_factor", "pf"), file_type="inverter"),
    Field("ambient_temp", False, Rule.MEAN, "C",
          ("ambient", "ambient_temp", "ambient_temperature", "air_temp"),
          requires="ambient", file_type="environment"),
    Field("irradiance", False, Rule.MEAN, "W/m2",
          ("irradiance", "ghi", "global_horizontal", "solar_radiation"),
          excludes=("dni",), file_type="irradiance"),
    Field("wind_speed", False, Rule.MEAN, "m/s",
          ("wind", "wind_speed", "windspeed")),
    Field("module_temp", False, Rule.MEAN, "C",
          ("module_temp", "panel_temp", "cell_temp", "pv_temp")),
    Field("humidity", False, Rule.MEAN, "%",
          ("humidity", "relative_humidity", "rh")),
)

KEY_COLUMNS = ("timestamp", "source_id")
MEASURES = tuple(f.name for f in FIELDS if f.rule is not Rule.KEY)

# Columns of the inverter landing table that are not canonical fields.
LOGGER_EXTRAS = {"dc_voltage": Rule.MEAN, "status": Rule.FIRST}

# Column order of the merged, aligned and rolled-up telemetry stages.
STAGE_MEASURES = ("energy", "dc_voltage", "module_temp", "status",
                  "ambient_temp", "wind_speed", "humidity", "irradiance")

WEATHER_MEASURES = ("ambient_temp", "wind_speed", "humidity")


def by_name(fields: tuple[Field, ...] = FIELDS) -> dict[str, Field]:
    return {f.name: f for f in fields}


def required_fields(fields: tuple[Field, ...] = FIELDS) -> list[str]:
    return [f.name for f in fields if f.required]


def rules(fields: tuple[Field, ...] = FIELDS, extras: dict[str, Rule] | None = None) -> dict[str, Rule]:
    """Roll-up rule per column name: canonical fields first, then extras."""
    out = {f.name: f.rule for f in fields if f.rule is not Rule.KEY}
    for name, rule in (extras or {}).items():
        out.setdefault(name, rule)
    return out
