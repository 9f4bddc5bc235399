"""DuckDB reference SQL for the exact (non-approximate) profiling and audit queries."""

from tillcast.queries.panels_sql import COMMODITY_LAG_PANEL
from tillcast.queries.shared_sql import FIRST_DEMOGRAPHICS, households, weeks
from tillcast.schema import DEMOGRAPHICS


def _frequency_share_sql(column: str) -> str:
    return f"""
    SELECT *, frequency / nullif(sum(frequency) OVER (), 0) AS density
    FROM (
        SELECT {column}, count(household_key) AS frequency
        FROM purchase_lines WHERE {column} IS NOT NULL GROUP BY ALL)"""


DAILY_BASKETS = """
    SELECT day_no, count(DISTINCT basket_id) AS baskets
    FROM purchase_lines WHERE day_no IS NOT NULL GROUP BY ALL"""

DAILY_BASKET_VOLATILITY = f"""
    SELECT *, CAST(count(*) OVER recent AS INTEGER) AS window_days,
           avg(baskets) OVER recent AS mean_baskets,
           stddev_samp(baskets) OVER recent AS stddev_baskets
    FROM ({DAILY_BASKETS})
    WINDOW recent AS (ORDER BY day_no RANGE BETWEEN 27 PRECEDING AND CURRENT ROW)"""

DEPARTMENT_SHARE = _frequency_share_sql("department")

PRODUCT_LOG_RANK = f"""
    SELECT *, ln(product_rank) AS log_rank
    FROM (
        SELECT *, row_number() OVER (ORDER BY frequency DESC, product_id) AS product_rank
        FROM ({_frequency_share_sql("product_id")}))"""

PROFILE_PURCHASE_LOG = f"""
    WITH totals AS (
        SELECT count(*) AS n_lines, count(DISTINCT household_key) AS n_households,
               count(DISTINCT basket_id) AS n_baskets, count(DISTINCT product_id) AS n_products
        FROM purchase_lines),
    top_product AS (SELECT * FROM ({PRODUCT_LOG_RANK}) WHERE product_rank = 1 AND frequency > 0),
    top_group AS (
        SELECT * FROM ({DEPARTMENT_SHARE}) WHERE frequency > 0
        ORDER BY frequency DESC, department LIMIT 1)
    SELECT *, round_even(10 * n_lines / nullif(n_baskets, 0), 0) / 10 AS lines_per_basket,
           (SELECT day_no FROM ({DAILY_BASKETS}) ORDER BY baskets DESC, day_no LIMIT 1)
               AS busiest_day,
           (SELECT product_id FROM top_product) AS top_product_id,
           (SELECT density FROM top_product) AS top_product_share,
           (SELECT department FROM top_group) AS top_department,
           (SELECT density FROM top_group) AS top_department_share
    FROM totals"""

REPURCHASE_GAPS = """
    WITH purchases AS (
        SELECT DISTINCT household_key, commodity_desc, day_no FROM purchase_lines
        WHERE household_key IS NOT NULL AND commodity_desc IS NOT NULL AND day_no IS NOT NULL),
    gaps AS (
        SELECT commodity_desc,
               day_no - lag(day_no) OVER (PARTITION BY household_key, commodity_desc
                                          ORDER BY day_no) AS gap
        FROM purchases)
    SELECT *, n_gaps / sum(n_gaps) OVER (PARTITION BY commodity_desc) AS share
    FROM (
        SELECT commodity_desc, (gap + 6) // 7 AS gap_weeks, count(*) AS n_gaps
        FROM gaps WHERE gap IS NOT NULL GROUP BY ALL)"""

COMMODITY_LAG_RATES = f"""
    WITH dense AS (
        SELECT commodity_desc, lag_no, household_key, coalesce(bought_week0, 0) AS bought,
               coalesce([bought_week1, bought_week2, bought_week3][lag_no], 0) AS earlier
        FROM (
            SELECT DISTINCT commodity_desc, lag_no
            FROM purchase_lines, (VALUES (1), (2), (3)) AS lags(lag_no)
            WHERE commodity_desc IS NOT NULL)
        LEFT JOIN (SELECT * FROM {households("purchase_lines")}, {weeks("purchase_lines")}) ON true
        LEFT JOIN ({COMMODITY_LAG_PANEL}) USING (household_key, commodity_desc, week_of))
    SELECT commodity_desc, lag_no,
           count(household_key) FILTER (earlier = 1) AS n_after,
           count(household_key) FILTER (earlier = 0) AS n_other,
           sum(bought * earlier) / nullif(n_after, 0) AS rate_after,
           sum(bought * (1 - earlier)) / nullif(n_other, 0) AS rate_other
    FROM dense GROUP BY commodity_desc, lag_no"""

_LOG_CHECKS = {
    "null_household": "household_key IS NULL",
    "null_basket": "basket_id IS NULL",
    "null_day": "day_no IS NULL",
    "egg_lookalike": (
        "commodity_desc <> 'EGGS' AND regexp_full_match(commodity_desc, ' *[Ee][Gg][Gg][Ss] *')"
    ),
    "repeated": """line_id NOT IN (
        SELECT first_id
        FROM (
            SELECT * EXCLUDE (line_id), min(line_id) AS first_id
            FROM purchase_lines GROUP BY ALL))""",
    "late": """line_id IN (
        SELECT line_id FROM purchase_lines WHERE household_key IS NOT NULL
        QUALIFY day_no < max(day_no) OVER (PARTITION BY household_key ORDER BY line_id))""",
    "shared_basket": """basket_id IN (
        SELECT basket_id FROM purchase_lines
        GROUP BY ALL HAVING count(DISTINCT household_key) > 1)""",
    "demographic_conflict": f"""line_id IN (
        SELECT line_id
        FROM purchase_lines AS line JOIN {FIRST_DEMOGRAPHICS} AS known USING (household_key)
        WHERE {" OR ".join(f"line.{name} <> known.{name}" for name in DEMOGRAPHICS)})""",
}

PURCHASE_LOG_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS n_lines FROM purchase_lines WHERE {condition}"
    for name, condition in _LOG_CHECKS.items()
)

PANEL_CONSISTENCY_AUDIT = """
    WITH kept AS (
        SELECT * FROM household_weeks
        QUALIFY row_id = max(row_id) OVER (PARTITION BY household_key, week_of))
    SELECT *, 'missing' AS problem
    FROM (
        SELECT * FROM (SELECT DISTINCT household_key FROM kept), (SELECT DISTINCT week_of FROM kept)
        EXCEPT SELECT household_key, week_of FROM kept)
    UNION
    SELECT household_key, week_of, 'repeated' FROM household_weeks
    GROUP BY household_key, week_of HAVING count(*) > 1
    UNION
    SELECT household_key, week_of, 'null_flag' FROM kept
    WHERE egg_week0 + egg_week1 + egg_week2 + egg_week3 IS NULL
    UNION
    SELECT household_key, later.week_of, 'lag_mismatch'
    FROM kept AS later JOIN kept AS earlier USING (household_key)
    WHERE earlier.egg_week0 <> CASE later.week_of - earlier.week_of
        WHEN 7 THEN later.egg_week1 WHEN 14 THEN later.egg_week2 WHEN 21 THEN later.egg_week3 END"""

CLASS_BALANCE = """
    SELECT egg_week0, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
    FROM household_weeks WHERE egg_week0 IS NOT NULL GROUP BY egg_week0"""

LAG_TRANSITION_RATES = """
    WITH pairs AS (
        SELECT *
        FROM (
            SELECT row_id, unnest([1, 2, 3]) AS lag_no,
                   unnest([egg_week1, egg_week2, egg_week3]) AS lag_value, egg_week0 AS label_value
            FROM household_weeks)
        WHERE lag_value IS NOT NULL AND label_value IS NOT NULL)
    SELECT lag_no, lag_value, label_value, count(row_id) AS n_rows,
           count(row_id) / sum(count(row_id)) OVER (PARTITION BY lag_no, lag_value) AS rate
    FROM (SELECT DISTINCT lag_no, lag_value FROM pairs)
    JOIN (SELECT DISTINCT lag_no, label_value FROM pairs) USING (lag_no)
    LEFT JOIN pairs USING (lag_no, lag_value, label_value)
    GROUP BY lag_no, lag_value, label_value"""

DEMOGRAPHIC_MISSINGNESS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing,
               n_missing / nullif(count(*), 0) AS proportion_missing
        FROM household_weeks""" for name in DEMOGRAPHICS
)

FREQUENT_PRODUCTS = f"""
    SELECT *, CAST(sum(frequency) OVER () AS BIGINT) AS total_lines FROM ({_frequency_share_sql("product_id")})
    QUALIFY frequency > 0 AND 1000 * frequency >= total_lines"""
