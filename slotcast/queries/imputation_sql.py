"""DuckDB SQL equivalents of the queries in `slotcast.queries.imputation`."""

from __future__ import annotations

from slotcast.queries.data_sql import with_reading_ctes, union

_GRAINS = {
    "geo_hour": ("geohash", "hour"),
    "geo": ("geohash", "-1"),
    "global": ("''", "-1"),
}


def _non_null_values_sql(attribute: str, grain: str) -> str:
    geohash_expr, hour_expr = _GRAINS[grain]
    return f"""
        SELECT '{attribute}' AS attribute, '{grain}' AS grain, {geohash_expr} AS geohash, {hour_expr} AS hour,
               {attribute} AS given
        FROM train WHERE {attribute} IS NOT NULL
    """


_CATEGORICAL_VALUES = union(
    _non_null_values_sql(name, grain)
    for name in ("road_type", "weather")
    for grain in ("geo", "global")
)
_NUMERIC_VALUES = union(
    [
        *(_non_null_values_sql("temperature", grain) for grain in _GRAINS),
        _non_null_values_sql("lanes", "global"),
    ]
)

TYPICAL_VALUES_CTE = f"""
    SELECT attribute, grain, geohash, hour, first(given ORDER BY n DESC, given) AS mode_value,
           NULL::DOUBLE AS median_value, sum(n)::BIGINT AS n_values
    FROM (SELECT *, count(*) AS n FROM ({_CATEGORICAL_VALUES}) GROUP BY ALL)
    GROUP BY attribute, grain, geohash, hour
    UNION ALL
    SELECT attribute, grain, geohash, hour, NULL, median(given), count(*)
    FROM ({_NUMERIC_VALUES}) GROUP BY attribute, grain, geohash, hour
"""


def _typical_value_sql(attribute: str, grain: str) -> str:
    value_column = (
        "mode_value" if attribute in ("road_type", "weather") else "median_value"
    )
    key_conditions = "".join(
        f" AND t.{key} = r.{key}" for key in _GRAINS[grain] if key.isalpha()
    )
    return f"""(SELECT {value_column} FROM typical t
                WHERE attribute = '{attribute}' AND grain = '{grain}'{key_conditions})"""


def imputed_readings_sql(global_defaults: bool) -> str:
    """Build SQL that imputes missing attributes in ``readings`` from the ``typical`` CTE."""
    grains = ("geo", "global") if global_defaults else ("geo",)
    road_modes, weather_modes = (
        ", ".join(_typical_value_sql(name, grain) for grain in grains)
        for name in ("road_type", "weather")
    )
    geo_hour_temp, geo_temp, global_temp = (
        _typical_value_sql("temperature", grain) for grain in _GRAINS
    )
    default_lanes = _typical_value_sql("lanes", "global") if global_defaults else "NULL"
    return f"""
        SELECT r.* REPLACE (coalesce(r.road_type, {road_modes}, 'Residential') AS road_type,
                            coalesce(r.weather, {weather_modes}, 'Sunny') AS weather,
                            coalesce(r.lanes, {default_lanes}) AS lanes,
                            coalesce(r.temperature, {geo_hour_temp}, {geo_temp}, {global_temp}) AS temperature),
               CASE WHEN r.temperature IS NOT NULL THEN 'given'
                    WHEN {geo_hour_temp} IS NOT NULL THEN 'geo_hour'
                    WHEN {geo_temp} IS NOT NULL THEN 'geo' ELSE 'global' END AS temperature_from,
               (r.temperature IS NULL)::INT AS missing_temperature,
               (r.weather IS NULL)::INT AS missing_weather,
               (r.road_type IS NULL)::INT AS missing_road_type
        FROM readings r
    """


TYPICAL_VALUES = with_reading_ctes(TYPICAL_VALUES_CTE)

IMPUTED_WITH_FIXED_DEFAULTS = with_reading_ctes(
    "SELECT origin, row_id, road_type, weather, temperature, temperature_from FROM filled",
    typical=TYPICAL_VALUES_CTE,
    filled=imputed_readings_sql(global_defaults=False),
)

IMPUTED_WITH_GLOBAL_DEFAULTS = with_reading_ctes(
    """
    SELECT origin, row_id, road_type, weather, lanes, temperature,
           missing_temperature, missing_weather, missing_road_type
    FROM filled
    """,
    typical=TYPICAL_VALUES_CTE,
    filled=imputed_readings_sql(global_defaults=True),
)
