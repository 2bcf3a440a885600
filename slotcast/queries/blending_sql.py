"""DuckDB reference queries for `slotcast.queries.blending`."""

from __future__ import annotations

from slotcast.queries.data_sql import HOUR, clip, r2, rmse, union, with_ctes

SCORE_CTES = {
    "by_fold": """
        SELECT past_id, model_name, fold_no, avg(DISTINCT log_score) AS x
        FROM past_scores WHERE isfinite(log_score) GROUP BY ALL
    """,
    "by_model": f"""
        SELECT past_id, model_name, count(*) AS n_folds, avg(x) AS log_mean,
               {clip("exp(avg(x)) - 1")} AS prediction
        FROM by_fold GROUP BY past_id, model_name
    """,
    "by_row": """
        SELECT past_id, max(prediction) FILTER (model_name = 'a') AS a,
                        max(prediction) FILTER (model_name = 'b') AS b,
                        max(prediction) FILTER (model_name = 'c') AS c
        FROM by_model WHERE model_name IN ('a', 'b', 'c') GROUP BY past_id
    """,
}


def _determinant_sql(col1: str, col2: str, col3: str) -> str:
    """Return SQL for the determinant of the 3 x 3 matrix whose columns are the given lists."""
    return " + ".join(
        f"{col1}[{i}] * ({col2}[{j}] * {col3}[{k}] - {col2}[{k}] * {col3}[{j}])"
        for i, j, k in ((1, 2, 3), (2, 3, 1), (3, 1, 2))
    )


def _scatter_column_sql(column: str) -> str:
    """Return SQL for one column of the ridge normal equations."""
    elements = (
        f"covar_pop({model}, {column}) * count(*) + {0.1 if model == column else 0}"
        for model in "abc"
    )
    return f"[{', '.join(elements)}]"


_RIDGE_PREDICTION = clip("(intercept + coef_a * a + coef_b * b + coef_c * c)")
_GRID_PREDICTION = clip("((percent_a * a + percent_b * b + percent_c * c) / 100)")

_CTES = {
    **SCORE_CTES,
    "actuals": "SELECT * FROM past_rows WHERE split_name = 'valid' AND demand IS NOT NULL",
    "pairs": "SELECT * FROM actuals JOIN by_row USING (past_id) WHERE a + b IS NOT NULL",
    "triples": "SELECT * FROM pairs WHERE c IS NOT NULL",
    "ridge": f"""
        SELECT n_rows, mean_demand,
               ({_determinant_sql("sy", "sb", "sc")}) / ({_determinant_sql("sa", "sb", "sc")}) AS coef_a,
               ({_determinant_sql("sa", "sy", "sc")}) / ({_determinant_sql("sa", "sb", "sc")}) AS coef_b,
               ({_determinant_sql("sa", "sb", "sy")}) / ({_determinant_sql("sa", "sb", "sc")}) AS coef_c,
               mean_demand - coef_a * ma - coef_b * mb - coef_c * mc AS intercept
        FROM (SELECT count(*) AS n_rows, avg(demand) AS mean_demand,
                     avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, {_scatter_column_sql("demand")} AS sy,
                     {_scatter_column_sql("a")} AS sa, {_scatter_column_sql("b")} AS sb, {_scatter_column_sql("c")} AS sc
              FROM triples)
    """,
    "ridge_errors": f"""
        SELECT {r2(_RIDGE_PREDICTION)} AS r2, {rmse(_RIDGE_PREDICTION)} AS error
        FROM (SELECT *, fit.* FROM (SELECT *, (SELECT ridge FROM ridge) AS fit FROM triples))
    """,
    "grid_errors": union(
        f"""
        SELECT {a} AS percent_a, {b} AS percent_b, {100 - a - b} AS percent_c, count(*) AS n_rows,
               {r2("mix")} AS r2, {rmse("mix")} AS error
        FROM (SELECT demand, ({a} * a + {b} * b + {100 - a - b} * c) / 100 AS mix FROM triples)
        """
        for a in range(20, 56, 5)
        for b in range(20, 56, 5)
        if 0 <= 100 - a - b <= 35
    ),
}


def _with_score_ctes(query: str, **extra_ctes: str) -> str:
    return with_ctes(query, **_CTES, **extra_ctes)


FOLD_AVERAGES = _with_score_ctes("""
    SELECT * FROM by_model
    WHERE past_id IN (SELECT past_id FROM past_rows WHERE split_name = 'test')
""")

PREDICTION_INTERVALS = _with_score_ctes(
    """
    SELECT past_id, model_name, prediction, greatest(prediction - coalesce(margin, 1), 0) AS low,
           least(prediction + coalesce(margin, 1), 1) AS high
    FROM by_model LEFT JOIN margins USING (model_name)
    WHERE past_id IN (SELECT past_id FROM past_rows WHERE split_name = 'test')
    """,
    margins="""
        SELECT model_name,
               list_sort(list(abs(prediction - demand)))[ceil((count(*) + 1) * 0.9)::INT] AS margin
        FROM by_model JOIN actuals USING (past_id) GROUP BY model_name
    """,
)

FOLD_ACCURACY = _with_score_ctes(
    f"""
    SELECT model_name, overall, fold_no, count(*) AS n_cases, {r2(clip("(exp(x) - 1)"))} AS r2,
           if(r2 < 0, 0, 100 * r2) AS score
    FROM twice JOIN actuals USING (past_id) GROUP BY model_name, overall, fold_no
    """,
    twice="""
        SELECT *, false AS overall FROM by_fold
        UNION ALL SELECT * REPLACE (0 AS fold_no), true FROM by_fold
    """,
)

SEGMENT_ERRORS = _with_score_ctes(
    union(
        f"""
        SELECT model_name, '{name}' AS segment_by,
               coalesce({expr}::VARCHAR, '(missing)') AS segment,
               count(*) AS n_rows, avg(demand) AS demand_mean, avg(prediction - demand) AS bias,
               {rmse("prediction")} AS rmse
        FROM by_model JOIN actuals USING (past_id) GROUP BY model_name, segment
        """
        for name, expr in [
            ("hour", HOUR),
            *((c, c) for c in ("geohash", "road_type", "weather")),
        ]
    )
)

TWO_MODEL_GRID = _with_score_ctes(
    """
    SELECT *, row_number() OVER (ORDER BY round(r2, 12) DESC, percent_a) = 1 AS is_best FROM mixes
    """,
    mixes=union(
        f"""SELECT {a} AS percent_a, count(*) AS n_rows, {r2("mix")} AS r2
            FROM (SELECT demand, ({a} * a + {100 - a} * b) / 100 AS mix FROM pairs)"""
        for a in range(0, 101, 5)
    ),
)

THREE_MODEL_GRID = _with_score_ctes("""
    SELECT * EXCLUDE (error),
           row_number() OVER (ORDER BY round(r2, 12) DESC, percent_a, percent_b) = 1 AS is_best
    FROM grid_errors
""")

RIDGE_STACK = _with_score_ctes("""
    SELECT n_rows, intercept, coef_a, coef_b, coef_c, (SELECT r2 FROM ridge_errors) AS r2 FROM ridge
""")

ENSEMBLE_FORECAST = _with_score_ctes(
    f"""
    SELECT past_id, if(ridge_wins, {_RIDGE_PREDICTION}, {_GRID_PREDICTION}) AS demand,
           if(ridge_wins, 'ridge', 'grid') AS method, n_missing
    FROM (SELECT * REPLACE (coalesce(a, mean_demand) AS a, coalesce(b, mean_demand) AS b,
                            coalesce(c, mean_demand) AS c),
                 (SELECT e.error FROM ridge_errors e) < wanted.error AS ridge_wins
          FROM wanted)
    """,
    best="SELECT * FROM grid_errors ORDER BY round(error, 14), percent_a, percent_b LIMIT 1",
    wanted="""
        SELECT past_id, a, b, c, (3 - list_count([a, b, c]))::INT AS n_missing, fit.*, mix.*
        FROM (SELECT *, (SELECT ridge FROM ridge) AS fit, (SELECT best FROM best) AS mix
              FROM past_rows LEFT JOIN by_row USING (past_id) WHERE split_name = 'test')
    """,
)

_STACKED_PREDICTION = clip("(intercept + weight_a * a + weight_b * b + weight_c * c)")
_SYSTEM_DETERMINANT = f"({_determinant_sql('sa', 'sb', 'sc')})"

CROSS_FITTED_STACKS = _with_score_ctes(
    """
    SELECT method, overall, fold_no, n_rows, intercept, weight_a, weight_b, weight_c, fit_r2,
           heldout_r2,
           (SELECT method FROM unseen WHERE overall ORDER BY heldout_r2 DESC, method LIMIT 1)
               AS chosen
    FROM fits JOIN seen USING (method, overall, fold_no)
              JOIN unseen USING (method, overall, fold_no)
    WHERE (SELECT count(DISTINCT own_fold) FROM cases) > 1
    """,
    cases="""
        SELECT demand, a, b, c, own_fold FROM triples JOIN (
            SELECT past_id, min(fold_no) AS own_fold FROM by_fold
            WHERE model_name IN ('a', 'b', 'c') GROUP BY past_id
        ) USING (past_id)
    """,
    sides="""
        SELECT false AS overall, fold_no, cases.*
        FROM cases JOIN (SELECT DISTINCT own_fold AS fold_no FROM cases) ON own_fold <> fold_no
        UNION ALL SELECT true, 0, * FROM cases
    """,
    ridges=f"""
        SELECT 'ridge' AS method, overall, fold_no,
               ({_determinant_sql("sy", "sb", "sc")}) / {_SYSTEM_DETERMINANT} AS weight_a,
               ({_determinant_sql("sa", "sy", "sc")}) / {_SYSTEM_DETERMINANT} AS weight_b,
               ({_determinant_sql("sa", "sb", "sy")}) / {_SYSTEM_DETERMINANT} AS weight_c,
               my - weight_a * ma - weight_b * mb - weight_c * mc AS intercept
        FROM (SELECT overall, fold_no, avg(demand) AS my, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc,
                     {_scatter_column_sql("demand")} AS sy, {_scatter_column_sql("a")} AS sa, {_scatter_column_sql("b")} AS sb,
                     {_scatter_column_sql("c")} AS sc
              FROM sides GROUP BY overall, fold_no)
    """,
    grids=f"""
        SELECT 'grid' AS method, overall, fold_no, percent_a / 100, percent_b / 100,
               percent_c / 100, 0
        FROM sides, (SELECT percent_a, percent_b, percent_c FROM grid_errors)
        GROUP BY overall, fold_no, percent_a, percent_b, percent_c
        QUALIFY row_number() OVER (PARTITION BY overall, fold_no
                                   ORDER BY round({rmse(_GRID_PREDICTION)}, 12),
                                            percent_a, percent_b) = 1
    """,
    fits="FROM ridges UNION ALL FROM grids",
    seen=f"""
        SELECT method, overall, fold_no, {r2(_STACKED_PREDICTION)} AS fit_r2
        FROM fits JOIN sides USING (overall, fold_no) GROUP BY method, overall, fold_no
    """,
    unseen=f"""
        SELECT method, own_fold IS NULL AS overall, coalesce(own_fold, 0) AS fold_no,
               count(*) AS n_rows, {r2(_STACKED_PREDICTION)} AS heldout_r2
        FROM cases JOIN fits ON own_fold = fits.fold_no AND NOT fits.overall
        GROUP BY GROUPING SETS ((method, own_fold), (method))
    """,
)

FORECAST_VIOLATIONS = with_ctes(
    """
    SELECT entry_name, count(*) AS n_rows, (SELECT count(*) FROM expected) AS n_expected,
           (SELECT count(*) FROM expected) - count(DISTINCT e.past_id) AS missing_ids,
           count(*) FILTER (e.past_id IS NULL) AS unknown_rows,
           count(DISTINCT s.past_id) FILTER (copies > 1) AS repeated_ids,
           count(*) FILTER (demand IS NULL OR isnan(demand)) AS null_rows,
           count(*) FILTER (NOT isnan(demand) AND demand NOT BETWEEN 0 AND 1) AS out_of_range_rows,
           count(DISTINCT e.past_id) = (SELECT count(*) FROM expected)
               AND unknown_rows + repeated_ids + null_rows + out_of_range_rows = 0 AS passed
    FROM counted s LEFT JOIN expected e ON s.past_id = e.past_id GROUP BY entry_name
    """,
    expected="SELECT past_id FROM past_rows WHERE split_name = 'test'",
    counted="""
        SELECT *, count(*) OVER (PARTITION BY entry_name, past_id) AS copies FROM past_submissions
    """,
)

FORECAST_PROFILES = """
    SELECT entry_name, count(*) AS n_rows, count(finite) AS n_values, avg(finite) AS demand_mean,
           stddev_samp(finite) AS demand_std, min(finite) AS demand_min, max(finite) AS demand_max
    FROM (SELECT entry_name, if(isfinite(demand), demand, NULL) AS finite FROM past_submissions)
    GROUP BY entry_name
"""
