"""DuckDB reference SQL for the streaming queries' expected results, computed in batch."""

from tillcast.queries.shared_sql import (
    ACCEPTED_EXPORTS,
    DEMOGRAPHIC_COLUMNS,
    FIRST_DEMOGRAPHICS,
    LATEST_MESSAGES,
    basket_averages_sql,
    egg_days,
    flags,
    households,
    lag_panel_sql,
    scored,
)
from tillcast.schema import ACTIVITY, LAGS

STREAM_CSV_TO_LOG = f"""
    SELECT day_no, count(*) AS n_lines, count(*) FILTER (commodity_desc = 'EGGS') AS egg_lines,
           sum(coalesce(net_spend_amt, 0)) AS net_spend
    FROM {ACCEPTED_EXPORTS} WHERE day_no IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_BASKETS = """
    SELECT day_no, count(DISTINCT basket_id) AS baskets,
           count(DISTINCT basket_id) FILTER (commodity_desc = 'EGGS') AS egg_baskets,
           count(*) AS n_lines
    FROM purchase_lines WHERE day_no IS NOT NULL GROUP BY ALL"""

STREAM_HOUSEHOLD_FEATURES = f"""
    SELECT household_key, line_count, avg_basket_discount, avg_basket_spend, {DEMOGRAPHIC_COLUMNS}
    FROM {households("purchase_lines")}
    LEFT JOIN {basket_averages_sql("purchase_lines")} USING (household_key)
    LEFT JOIN {FIRST_DEMOGRAPHICS} USING (household_key)"""

STREAM_WEEKLY_EGG_FLAGS = f"""
    SELECT household_key, CAST(704 + 7 * ceil((day_no - 704) / 7) AS INTEGER) AS week_of,
           count(*) AS n_lines,
           max(CASE WHEN commodity_desc = 'EGGS' THEN 1 ELSE 0 END) AS bought_eggs
    FROM {LATEST_MESSAGES} WHERE household_key IS NOT NULL AND day_no IS NOT NULL
    GROUP BY ALL"""

STREAM_CHANGES_TO_PANEL = f"""
    WITH newest AS (
        SELECT * FROM purchase_changes
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY feed_offset DESC) = 1),
    remaining AS MATERIALIZED (
        SELECT * FROM purchase_lines WHERE line_id NOT IN (SELECT line_id FROM newest)
        UNION ALL BY NAME
        SELECT * FROM newest WHERE NOT deleted)
    SELECT * FROM {lag_panel_sql("remaining", "last_sale")}"""

_LOG_ODDS = " + ".join(
    f"coalesce(m.{name}, 0) * r.{name}" for name in (*LAGS, ACTIVITY)
)

STREAM_NEXT_WEEK_FORECAST = f"""
    WITH upcoming AS (
        SELECT household_key, as_of_day, line_count, {flags("as_of_day + 7")}
        FROM (
            SELECT *, (SELECT max(day_no) FROM purchase_lines) AS as_of_day
            FROM {households("purchase_lines")})
        LEFT JOIN {egg_days("purchase_lines")} AS bought USING (household_key)
        GROUP BY ALL)
    SELECT r.* EXCLUDE (egg_week0), 1 / (1 + exp(-(m.intercept + {_LOG_ODDS}))) AS probability
    FROM upcoming AS r, saved_models AS m WHERE m.model_name = 'final'"""

STREAM_SCORING_QUALITY = f"""
    SELECT week_of, count(*) AS n_rows, count(p + egg_week0) AS n_scored,
           count(*) FILTER (CAST(p >= 0.5 AS INTEGER) = egg_week0) / count(*) AS accuracy,
           avg(pow(p - egg_week0, 2)) AS brier_scored
    FROM {scored("household_weeks", "final")} GROUP BY week_of"""
