"""DuckDB SQL fragments shared by the reference queries, written for readability over speed."""

from tillcast.schema import DEMOGRAPHICS, EXPORT_TYPES, NUMERIC_PREDICTORS


def weeks(log_table: str, period_days: int = 7, lags: int = 3) -> str:
    """Return SQL for each period's ``week_of`` and the latest sale day up to it, ``last_sale``."""
    return f"""(
        SELECT week_of, (SELECT max(day_no) FROM {log_table} WHERE day_no <= week_of) AS last_sale
        FROM (
            SELECT CAST(last_day - {period_days} * unnest(range(n_periods)) AS INTEGER) AS week_of
            FROM (
                SELECT max(day_no) AS last_day,
                       (max(day_no) - min(day_no) + 1) // {period_days} - {lags} AS n_periods
                FROM {log_table})))"""


def flags(
    anchor: str, prefix: str = "egg_week", period_days: int = 7, lags: int = 3
) -> str:
    """Return SQL aggregates flagging a joined ``bought.day_no`` per lag window from ``anchor``."""
    return ", ".join(
        f"max(CASE WHEN {anchor} - bought.day_no BETWEEN {lag * period_days} "
        f"AND {(lag + 1) * period_days - 1} THEN 1 ELSE 0 END) AS {prefix}{lag}"
        for lag in range(lags + 1)
    )


def households(log_table: str) -> str:
    """Return SQL for each household in the log with its ``line_count``."""
    return f"""(
        SELECT household_key, count(basket_id) AS line_count
        FROM {log_table} WHERE household_key IS NOT NULL GROUP BY ALL)"""


def egg_days(log_table: str) -> str:
    """Return SQL for the distinct days on which each household bought eggs."""
    return f"(SELECT DISTINCT household_key, day_no FROM {log_table} WHERE commodity_desc = 'EGGS')"


def lag_panel_sql(log_table: str, anchor: str) -> str:
    """Return SQL for the weekly lag panel, anchored on ``week_of`` or ``last_sale``."""
    return f"""(
        SELECT household_key, line_count, week_of, {flags(anchor)}
        FROM (SELECT * FROM {households(log_table)}, {weeks(log_table)})
        LEFT JOIN {egg_days(log_table)} AS bought USING (household_key)
        GROUP BY ALL)"""


def basket_averages_sql(log_table: str, keys: str = "household_key") -> str:
    """Return SQL for both basket averages and their denominators, for keys that have a basket."""
    return f"""(
        SELECT {keys}, count(*) AS n_baskets, count(spend) AS n_spend_baskets,
               avg(discount) AS avg_basket_discount, avg(spend) AS avg_basket_spend
        FROM (
            SELECT {keys}, basket_id, sum(coalesce(loy_card_disc, 0)) AS discount,
                   sum(coalesce(net_spend_amt, 0))
                       FILTER (commodity_desc IS DISTINCT FROM 'EGGS') AS spend
            FROM {log_table} WHERE basket_id IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)"""


def draw(table: str) -> str:
    """Return SQL for a hash-based train/test split by household.

    Each household has its ``draw_rank``, ``side`` and ``train_households``.
    """
    return f"""(
        SELECT *, CASE WHEN draw_rank <= train_households THEN 'train' ELSE 'test' END AS side
        FROM (
            SELECT household_key,
                   row_number() OVER (ORDER BY md5('42:' || household_key)) AS draw_rank,
                   CAST(round_even(0.7::DOUBLE * count(*) OVER (), 0) AS BIGINT) AS train_households
            FROM (SELECT DISTINCT household_key FROM {table} WHERE household_key IS NOT NULL)))"""


def scored(panel_table: str, model_name: str | None = None) -> str:
    """Return SQL that adds ``model_name`` and probability ``p`` for one or all saved models."""
    terms = " + ".join(
        f"CASE WHEN m.{name} IS NULL THEN 0 ELSE m.{name} * r.{name} END"
        for name in NUMERIC_PREDICTORS
    )
    model_filter = f"WHERE m.model_name = '{model_name}'" if model_name else ""
    return f"""(
        SELECT r.*, m.model_name, 1 / (1 + exp(-(m.intercept + {terms}))) AS p
        FROM {panel_table} AS r, saved_models AS m {model_filter})"""


def roll_forward_sql(panel_table: str) -> str:
    """Return SQL that shifts the lags by one week; ``egg_week0`` stays the last observed label."""
    return f"""(
        SELECT * REPLACE (r.egg_week0 AS egg_week1, r.egg_week1 AS egg_week2,
                          r.egg_week2 AS egg_week3),
               week_of + 7 AS forecast_week
        FROM {panel_table} AS r)"""


DEMOGRAPHIC_COLUMNS = ", ".join(DEMOGRAPHICS)

COHORT = "CASE WHEN marital_status_code IS NULL THEN 'plain' ELSE 'demographic' END"

LATEST_WEEK = """(
    SELECT * FROM household_weeks WHERE week_of = (SELECT max(week_of) FROM household_weeks))"""

_FIRST_NON_NULL_VALUES = ", ".join(
    f"first({name} ORDER BY line_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in DEMOGRAPHICS
)
FIRST_DEMOGRAPHICS = f"""(
    SELECT household_key, {_FIRST_NON_NULL_VALUES}
    FROM purchase_lines WHERE household_key IS NOT NULL GROUP BY ALL)"""

LATEST_MESSAGES = """(
    SELECT * EXCLUDE (feed_offset, received_day) FROM purchase_feed
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY feed_offset DESC) = 1)"""

MERGED_LOG = f"""(
    SELECT *, 'kept' AS change FROM purchase_lines
    WHERE line_id NOT IN (SELECT line_id FROM purchase_feed)
    UNION ALL BY NAME
    SELECT *, CASE WHEN line_id IN (SELECT line_id FROM purchase_lines)
                   THEN 'updated' ELSE 'inserted' END AS change
    FROM {LATEST_MESSAGES})"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

# Split ``line_text`` into unquoted fields, with null for missing values; null if quoting is malformed.
SPLIT_CSV_FIELDS = f"""
    CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN text NOT IN ('', 'NA', 'NaN') THEN text END
        FOR text IN [
            CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)]]
    END"""

# Non-header lines of the CSV exports; ``fields`` is null unless the line parses into 15 fields.
EXPORT_FIELDS = f"""(
    SELECT file_id, line_text, CASE WHEN len(cut) = 15 THEN cut END AS fields
    FROM (SELECT *, {SPLIT_CSV_FIELDS} AS cut FROM purchase_csv WHERE line_no <> 1))"""

_NUMBER_PATTERNS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}
_EXPORT_COLUMNS = [
    (f"fields[{position}]", name, data_type.simpleString())
    for position, (name, data_type) in enumerate(EXPORT_TYPES.items(), start=1)
]
TYPED_FIELDS = ", ".join(
    f"TRY_CAST({field} AS {sql_type}) AS {name}"
    for field, name, sql_type in _EXPORT_COLUMNS
)
NUMERIC_FIELDS_ARE_VALID = " AND ".join(
    f"({field} IS NULL OR regexp_full_match({field}, '{_NUMBER_PATTERNS[sql_type]}') "
    f"AND isfinite(TRY_CAST({field} AS {sql_type})::DOUBLE))"
    for field, _, sql_type in _EXPORT_COLUMNS
    if sql_type in _NUMBER_PATTERNS
)

# Non-header lines of the CSV exports, with typed columns and a validation ``status``.
PARSED_EXPORTS = f"""(
    SELECT file_id, {TYPED_FIELDS},
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN fields IS NULL THEN 'bad_shape'
                WHEN {NUMERIC_FIELDS_ARE_VALID} THEN 'valid'
                ELSE 'bad_number' END AS status
    FROM {EXPORT_FIELDS})"""

ACCEPTED_EXPORTS = (
    f"(SELECT * EXCLUDE (status) FROM {PARSED_EXPORTS} WHERE status = 'valid')"
)
