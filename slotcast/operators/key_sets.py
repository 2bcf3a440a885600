"""Grouping keys for computing demand statistics over the readings."""

from __future__ import annotations

from dataclasses import dataclass

from slotcast.functions.attributes import area_prefixes
from slotcast.functions.clock import SLOTS_PER_DAY, SLOTS_PER_HOUR, band_flag_sql


@dataclass(frozen=True)
class KeyComponent:
    """One component of a grouping key: a SQL expression over a single column of the readings.

    If ``n_values`` is set, the component is an integer in the range ``[0, n_values)``.
    """

    column: str
    sql: str
    n_values: int | None = None


@dataclass(frozen=True)
class KeySet:
    """A named grouping key with at most one text component and one numeric component."""

    name: str
    text: KeyComponent | None = None
    number: KeyComponent | None = None

    @property
    def columns(self) -> list[str]:
        """The source columns that the key is computed from."""
        return [component.column for component in (self.text, self.number) if component]

    @property
    def text_sql(self) -> str:
        return self.text.sql if self.text else "''"

    @property
    def number_sql(self) -> str:
        return f"double({self.number.sql})" if self.number else "0D"


_CELL, _ROAD, _LANES, _WEATHER = (
    KeyComponent(column, column)
    for column in ("geohash", "road_type", "lanes", "weather")
)
_SLOT = KeyComponent("slot", "slot", SLOTS_PER_DAY)
_HOUR = KeyComponent("slot", f"slot div {SLOTS_PER_HOUR}", 24)
_PEAK = KeyComponent("slot", band_flag_sql(_HOUR.sql, "is_peak_hour"), 2)

OVERALL = KeySet("overall")
GEO = KeySet("geo", _CELL)
SLOT = KeySet("slot", number=_SLOT)
GEO_SLOT = KeySet("geo_slot", _CELL, _SLOT)
Q5, Q4, Q3 = (
    KeySet(name, KeyComponent("geohash", sql)) for name, sql in area_prefixes().items()
)
GEO_HOUR = KeySet("geo_hour", _CELL, _HOUR)
ROAD_LANES = KeySet("road_lanes", _ROAD, _LANES)
GEO_PEAK = KeySet("geo_peak", _CELL, _PEAK)
WEATHER_SLOT = KeySet("weather_slot", _WEATHER, _SLOT)
ROAD_HOUR = KeySet("road_hour", _ROAD, _HOUR)

PLAIN_KEY_SETS = (GEO, SLOT, GEO_SLOT, Q5, Q4, GEO_HOUR, ROAD_LANES)
PLACE_AND_TIME_KEY_SETS = (GEO, SLOT, GEO_SLOT, GEO_HOUR, Q5, Q4, Q3)
ALL_KEY_SETS = (
    GEO,
    SLOT,
    GEO_SLOT,
    Q5,
    Q4,
    Q3,
    GEO_HOUR,
    ROAD_LANES,
    GEO_PEAK,
    WEATHER_SLOT,
    ROAD_HOUR,
)
