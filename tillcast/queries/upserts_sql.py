"""DuckDB reference SQL for the upsert queries' expected results, computed as full rebuilds."""

from tillcast.queries.shared_sql import (
    MERGED_LOG,
    basket_averages_sql,
    households,
    lag_panel_sql,
    roll_forward_sql,
    scored,
)
from tillcast.schema import FLAGS

MERGE_FEED_INTO_LOG = f"SELECT * FROM {MERGED_LOG}"

UPSERT_HOUSEHOLD_FEATURES = f"""
    WITH merged AS {MERGED_LOG}
    SELECT household_key, line_count, avg_basket_discount, avg_basket_spend
    FROM {households("merged")} LEFT JOIN {basket_averages_sql("merged")} USING (household_key)"""

REFRESH_PANEL_FROM_FEED = f"""
    WITH merged AS {MERGED_LOG}
    SELECT household_key, week_of,
           CASE WHEN stale.egg_week0 IS NULL THEN 'inserted'
                WHEN fresh.egg_week0 IS NULL THEN 'deleted'
                ELSE 'updated' END AS change,
           {", ".join(f"fresh.{name}" for name in FLAGS)}
    FROM {lag_panel_sql("purchase_lines", "week_of")} AS stale
    FULL JOIN {lag_panel_sql("merged", "week_of")} AS fresh USING (household_key, week_of)
    WHERE {" OR ".join(f"stale.{name} IS DISTINCT FROM fresh.{name}" for name in FLAGS)}"""

UPSERT_WEEKLY_FORECASTS = f"""
    WITH newest AS (
        SELECT * FROM household_weeks
        QUALIFY row_number() OVER (PARTITION BY household_key
                                   ORDER BY week_of DESC, row_id DESC) = 1)
    SELECT household_key, forecast_week, row_id AS source_row_id, p AS probability
    FROM {scored(roll_forward_sql("newest"), "final")}"""
