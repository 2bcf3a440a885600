"""DuckDB SQL equivalents of the queries in `slotcast.queries.publishing`, where expressible."""

from slotcast.queries.blending_sql import FORECAST_VIOLATIONS
from slotcast.queries.data_sql import with_ctes

PUBLISHED_VERSIONS = with_ctes(
    """
    SELECT t.entry_name,
           CASE WHEN NOT t.passed THEN 'refused'
                WHEN t.newest = (SELECT max(newest) FROM turns) THEN 'current'
                ELSE 'expired' END AS status,
           if(t.passed, t.newest, NULL) AS version_no,
           t.n_rows, t.demand_sum, t.demand_min, t.demand_max, t.newest AS served_version,
           coalesce(s.n_rows, 0) AS served_rows, coalesce(s.demand_sum, 0) AS served_sum
    FROM turns t LEFT JOIN turns s ON s.passed AND s.newest = t.newest
    """,
    verdicts=FORECAST_VIOLATIONS,
    ranges="""
        SELECT entry_name, sum(demand) AS demand_sum, min(demand) AS demand_min,
               max(demand) AS demand_max
        FROM past_submissions WHERE isfinite(demand) GROUP BY entry_name
    """,
    turns="""
        SELECT *, (sum(passed::INT) OVER (ORDER BY entry_name))::INT AS newest
        FROM verdicts LEFT JOIN ranges USING (entry_name)
    """,
)
