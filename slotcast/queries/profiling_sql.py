"""DuckDB SQL equivalents of the queries in `slotcast.queries.profiling`."""

from slotcast.queries.data_sql import LAST_DAY, with_reading_ctes, union

DAY_PROFILE = with_reading_ctes("""
    SELECT origin, day_no,
           if(origin = 'train', (SELECT count(*) FROM (DESCRIBE demand_train)),
                                (SELECT count(*) FROM (DESCRIBE demand_test)))::INT AS n_columns,
           count(*) AS n_rows, count(DISTINCT geohash) AS n_geohashes,
           min(slot) AS first_slot, max(slot) AS last_slot,
           n_rows - count(road_type) AS missing_road_type,
           n_rows - count(lanes) AS missing_lanes,
           n_rows - count(temperature) AS missing_temperature,
           n_rows - count(weather) AS missing_weather
    FROM readings GROUP BY origin, day_no
""")

TARGET_PROFILE = union(f"""
    SELECT '{subset}' AS subset, count(*) AS n_rows,
           avg(ln(1 + demand)) AS target_mean, stddev_pop(ln(1 + demand)) AS target_std,
           avg(demand) AS demand_mean, min(demand) AS demand_min, max(demand) AS demand_max
    FROM demand_train WHERE day_no {comparison} {LAST_DAY}
    """ for subset, comparison in {"all": "<=", "fit": "<", "valid": "="}.items())

DUPLICATE_READINGS = with_reading_ctes("""
    SELECT geohash, day_no, slot, count(*) AS n_rows, count(DISTINCT demand) AS n_demands,
           min(demand) AS demand_min, max(demand) AS demand_max, avg(demand) AS demand_mean,
           min(row_id) AS first_row_id
    FROM train GROUP BY geohash, day_no, slot HAVING count(*) > 1
""")

SLOT_GAPS = with_reading_ctes(
    """
    SELECT geohash, day_no, count(*)::INT AS n_slots,
           min(slot) AS first_slot, max(slot) AS last_slot,
           (count(*) FILTER (gap > 0))::INT AS n_gaps, coalesce(max(gap), 0) AS longest_gap
    FROM steps GROUP BY geohash, day_no
    """,
    steps="""
        SELECT *, slot - lag(slot) OVER (PARTITION BY geohash, day_no ORDER BY slot) - 1 AS gap
        FROM (SELECT DISTINCT geohash, day_no, slot FROM train)
    """,
)
