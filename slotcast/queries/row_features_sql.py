"""DuckDB SQL equivalents of the queries in `slotcast.queries.row_features`."""

from slotcast.queries.data_sql import with_reading_ctes

TIME_COLUMNS = """
    sin(2 * pi() * hour / 24) AS sin_hour, cos(2 * pi() * hour / 24) AS cos_hour,
    sin(2 * pi() * slot / 96) AS sin_slot, cos(2 * pi() * slot / 96) AS cos_slot,
    (hour BETWEEN 6 AND 18)::INT AS is_daytime,
    (hour BETWEEN 7 AND 10)::INT AS is_morning_rush,
    (hour BETWEEN 17 AND 21)::INT AS is_evening,
    (hour BETWEEN 0 AND 5)::INT AS is_night,
    (hour BETWEEN 17 AND 20)::INT AS is_evening_rush,
    peak AS is_peak_hour,
    (hour BETWEEN 11 AND 14)::INT AS is_midday,
    (hour BETWEEN 22 AND 23)::INT AS is_late_night
"""

ATTRIBUTE_COLUMNS = """
    coalesce(list_position(['Residential', 'Street', 'Highway'], road_type), 0) - 1
        AS road_type_enc,
    coalesce(list_position(['Sunny', 'Rainy', 'Foggy', 'Snowy'], weather), 0) - 1 AS weather_enc,
    if(large_vehicles = 'Allowed', 1, 0) AS large_vehicles_flag,
    if(landmarks = 'Yes', 1, 0) AS landmarks_flag,
    if(road_type = 'Highway' AND landmarks = 'Yes', 1, 0) AS highway_x_landmark,
    lanes * greatest(road_type_enc, 0) AS lanes_x_road,
    weather_enc * temperature AS weather_x_temp,
    lanes * large_vehicles_flag AS lanes_x_vehicles,
    road_type_enc * weather_enc AS road_x_weather
"""

TIME_FEATURES = with_reading_ctes(
    f"SELECT origin, row_id, hour, minute, slot, {TIME_COLUMNS} FROM readings"
)
ATTRIBUTE_FEATURES = with_reading_ctes(
    f"SELECT origin, row_id, {ATTRIBUTE_COLUMNS}, q5, q4, q3 FROM readings"
)
