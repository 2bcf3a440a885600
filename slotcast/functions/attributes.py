"""Categorical encodings for road and weather attributes, and geohash prefix features.

Functions return a Spark SQL expression, or a dict of expressions keyed by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

# Known categories, ordered by their ordinal codes 0, 1, 2, ...
ROAD_TYPES = ("Residential", "Street", "Highway")
WEATHER_KINDS = ("Sunny", "Rainy", "Foggy", "Snowy")
UNKNOWN_CODE = -1

# Geohash prefix length for each area level, from finest to coarsest.
AREA_PREFIXES = {"q5": 5, "q4": 4, "q3": 3}
FLAGGED_ATTRIBUTES = ("temperature", "weather", "road_type")


def ordinal_code(column: str, categories: Sequence[str]) -> str:
    """Encode a value as its index in ``categories``, or -1 if it is unknown or null."""
    when_clauses = " ".join(
        f"WHEN '{category}' THEN {code}" for code, category in enumerate(categories)
    )
    return f"(CASE {column} {when_clauses} ELSE {UNKNOWN_CODE} END)"


def equals_flag(column: str, value: str) -> str:
    """Return SQL that is 1 if the column equals ``value`` (null-safe), else 0."""
    return f"int({column} <=> '{value}')"


def attribute_features() -> dict[str, str]:
    """Return ordinal encodings, binary flags and interaction terms, which propagate nulls."""
    road = ordinal_code("road_type", ROAD_TYPES)
    weather = ordinal_code("weather", WEATHER_KINDS)
    large_vehicles = equals_flag("large_vehicles", "Allowed")
    landmarks = equals_flag("landmarks", "Yes")
    return {
        "road_type_enc": road,
        "weather_enc": weather,
        "large_vehicles_flag": large_vehicles,
        "landmarks_flag": landmarks,
        "highway_x_landmark": f"{equals_flag('road_type', 'Highway')} * {landmarks}",
        "lanes_x_road": f"lanes * greatest({road}, 0)",
        "weather_x_temp": f"{weather} * temperature",
        "lanes_x_vehicles": f"lanes * {large_vehicles}",
        "road_x_weather": f"{road} * {weather}",
    }


def area_prefixes() -> dict[str, str]:
    """Truncate the geohash to each area's prefix length. Shorter geohashes are unchanged."""
    return {
        name: f"substring(geohash, 1, {length})"
        for name, length in AREA_PREFIXES.items()
    }


def missing_flags() -> dict[str, str]:
    """Return ``missing_<attribute>`` flags that are 1 for nulls. Compute them before imputation."""
    return {f"missing_{name}": f"int({name} IS NULL)" for name in FLAGGED_ATTRIBUTES}
