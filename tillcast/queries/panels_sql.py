"""DuckDB SQL reference implementations of the panel queries."""

from tillcast.queries.shared_sql import (
    DEMOGRAPHIC_COLUMNS,
    FIRST_DEMOGRAPHICS,
    LATEST_WEEK,
    basket_averages_sql,
    egg_days,
    flags,
    households,
    lag_panel_sql,
    roll_forward_sql,
    weeks,
)

_LOG_TABLE = "purchase_lines"

BUILD_LAG_PANEL = f"SELECT * FROM {lag_panel_sql(_LOG_TABLE, 'last_sale')}"

CALENDAR_LAG_PANEL = f"SELECT * FROM {lag_panel_sql(_LOG_TABLE, 'week_of')}"

BUILD_ENRICHED_PANEL = f"""
    SELECT household_key, line_count, week_of, 'Week of ' || week_of AS week_label,
           egg_week0, egg_week1, egg_week2, egg_week3, {DEMOGRAPHIC_COLUMNS},
           avg_basket_discount, avg_basket_spend
    FROM {lag_panel_sql(_LOG_TABLE, "last_sale")}
    LEFT JOIN {FIRST_DEMOGRAPHICS} USING (household_key)
    LEFT JOIN {basket_averages_sql(_LOG_TABLE)} USING (household_key)"""

PANEL_CALENDAR = f"""
    SELECT *, (SELECT count(*) FROM purchase_lines
               WHERE day_no BETWEEN window_start AND window_end) AS n_lines
    FROM (
        SELECT week_of, lag_no, 'Week of ' || week_of AS week_label,
               last_sale - 7 * lag_no - 6 AS window_start, last_sale - 7 * lag_no AS window_end
        FROM {weeks(_LOG_TABLE)}, (VALUES (0), (1), (2), (3)) AS lags(lag_no))"""

STACK_CUTOFF_SNAPSHOTS = f"""
    SELECT cutoff_day, household_key, anchor_day, lines_to_date, {flags("anchor_day")}
    FROM (
        SELECT cutoff_day, household_key,
               (SELECT max(day_no) FROM purchase_lines WHERE day_no <= cutoff_day) AS anchor_day,
               (SELECT count(basket_id) FROM purchase_lines AS line
                WHERE line.household_key = h.household_key AND day_no <= cutoff_day)
                   AS lines_to_date
        FROM {households(_LOG_TABLE)} AS h, (VALUES (585), (600), (660), (704)) AS cutoffs(cutoff_day))
    LEFT JOIN {egg_days(_LOG_TABLE)} AS bought USING (household_key)
    GROUP BY ALL"""

POINT_IN_TIME_PANEL = f"""
    WITH past AS (SELECT * FROM purchase_lines JOIN {weeks(_LOG_TABLE)} ON day_no <= week_of - 7),
    activity AS (SELECT household_key, week_of, count(basket_id) AS n_lines FROM past GROUP BY ALL)
    SELECT household_key, week_of, egg_week0, egg_week1, egg_week2, egg_week3,
           coalesce(n_lines, 0) AS line_count, avg_basket_discount, avg_basket_spend
    FROM {lag_panel_sql(_LOG_TABLE, "week_of")}
    LEFT JOIN activity USING (household_key, week_of)
    LEFT JOIN {basket_averages_sql("past", "household_key, week_of")} USING (household_key, week_of)"""

_PURCHASES = """(
    SELECT DISTINCT household_key, commodity_desc, day_no FROM purchase_lines
    WHERE household_key IS NOT NULL AND commodity_desc IS NOT NULL)"""

COMMODITY_LAG_PANEL = f"""
    SELECT household_key, commodity_desc, week_of, {flags("week_of", "bought_week")}
    FROM {_PURCHASES} AS bought JOIN {weeks(_LOG_TABLE)} ON day_no BETWEEN week_of - 27 AND week_of
    GROUP BY ALL"""

# Order history mapped to the purchase log's column names; day_no is days since the Unix epoch.
ORDER_LINES = """(
    SELECT o_custkey AS household_key, o_orderkey AS basket_id, p_type,
           CAST(o_orderdate AS DATE) - DATE '1970-01-01' AS day_no
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL)"""


def order_panel_sql(period_days: int, lags: int) -> str:
    """Return the SQL for the lag panel of promotional orders."""
    return f"""
    WITH lines AS {ORDER_LINES}
    SELECT household_key AS o_custkey, DATE '1970-01-01' + week_of AS period_end, line_count,
           {flags("week_of", "event_lag", period_days, lags)}
    FROM (SELECT * FROM {households("lines")}, {weeks("lines", period_days, lags)})
    LEFT JOIN (SELECT DISTINCT household_key, day_no FROM lines WHERE p_type = 'PROMO') AS bought
        USING (household_key)
    GROUP BY ALL"""


ORDER_HISTORY_LAG_PANEL = order_panel_sql(period_days=28, lags=5)

ROLL_LAGS_FORWARD = f"""
    SELECT row_id, household_key, forecast_week, line_count, egg_week1, egg_week2, egg_week3,
           {DEMOGRAPHIC_COLUMNS}, avg_basket_discount, avg_basket_spend
    FROM {roll_forward_sql(LATEST_WEEK)}"""
