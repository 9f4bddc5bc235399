"""DuckDB reference SQL for the model scoring and evaluation queries."""

from tillcast.queries.shared_sql import COHORT, LATEST_WEEK, roll_forward_sql, scored
from tillcast.schema import DEMOGRAPHICS, NUMERIC_PREDICTORS

_ALL_MODEL_SCORES = scored("household_weeks")
_FINAL_MODEL_SCORES = scored("household_weeks", "final")
_PREDICTED_CLASS = "CAST(p >= 0.5 AS INTEGER)"

SCORE_PANEL_EXPORT = f"""
    SELECT row_id, household_key, p AS predictions, egg_week0 AS target FROM {_FINAL_MODEL_SCORES}"""

CLASSIFY_PANEL_EXPORT = f"""
    SELECT row_id, household_key, {_PREDICTED_CLASS} AS predictions, egg_week0 AS target
    FROM {_FINAL_MODEL_SCORES}"""

FORECAST_NEXT_WEEK_EXPORT = f"""
    SELECT row_id, household_key, forecast_week, p AS predictions, {_PREDICTED_CLASS} AS predicted_class,
           egg_week0 AS last_observed
    FROM {scored(roll_forward_sql(LATEST_WEEK), "final")}"""


def _weight(term: str) -> str:
    return f"(SELECT weight FROM demographic_weights WHERE term = {term})"


_DEMOGRAPHIC_LOG_ODDS = " + ".join(
    [
        f"coalesce({_weight(repr('intercept'))}, 0)",
        *(
            f"coalesce({_weight(repr(name))}, 0) * {name}"
            for name in NUMERIC_PREDICTORS
        ),
        *(_weight(f"'{name}=' || {name}") for name in DEMOGRAPHICS),
    ]
)
_HAS_NULL_TERM = " OR ".join(
    f"{name} IS NULL" for name in (*NUMERIC_PREDICTORS, *DEMOGRAPHICS)
)

ROUTED_COHORT_SCORES = f"""
    SELECT row_id, cohort,
           CASE WHEN probability IS NOT NULL THEN 'scored'
                WHEN cohort = 'plain' OR {_HAS_NULL_TERM} THEN 'incomplete'
                ELSE 'unseen_level' END AS status,
           probability
    FROM (
        SELECT *, {COHORT} AS cohort,
               CASE WHEN marital_status_code IS NULL THEN p
                    ELSE 1 / (1 + exp(-({_DEMOGRAPHIC_LOG_ODDS}))) END AS probability
        FROM household_weeks LEFT JOIN (SELECT row_id, p FROM {_FINAL_MODEL_SCORES}) USING (row_id))"""

MODEL_ACCURACY = f"""
    SELECT model_name, coalesce(own_cohort, 'all') AS cohort, count(*) AS n_rows,
           count(p + egg_week0) AS n_scored,
           count(*) FILTER ({_PREDICTED_CLASS} = egg_week0) / count(*) AS accuracy,
           count(*) FILTER (egg_week0 = 0) / count(*) AS baseline_accuracy
    FROM (SELECT *, {COHORT} AS own_cohort FROM {_ALL_MODEL_SCORES})
    GROUP BY model_name, ROLLUP (own_cohort)"""

BRIER_SCORE = f"""
    SELECT model_name, count(row_id) AS n_rows, count(p + egg_week0) AS n_scored,
           CASE WHEN n_scored = n_rows THEN avg(pow(p - egg_week0, 2)) END AS brier,
           avg(pow(p - egg_week0, 2)) AS brier_scored
    FROM (SELECT model_name FROM saved_models) LEFT JOIN {_ALL_MODEL_SCORES} USING (model_name)
    GROUP BY model_name"""

CONFUSION_MATRIX = f"""
    SELECT model_name, predicted, actual, count(row_id) AS n_rows
    FROM (
        SELECT model_name, predicted, actual
        FROM saved_models, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(predicted, actual))
    LEFT JOIN (SELECT *, {_PREDICTED_CLASS} AS predicted, egg_week0 AS actual FROM {_ALL_MODEL_SCORES})
        USING (model_name, predicted, actual)
    GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
    SELECT model_name, threshold_pct,
           count(*) FILTER (p >= threshold_pct / 100 AND egg_week0 = 1) AS tp,
           count(*) FILTER (p >= threshold_pct / 100 AND egg_week0 = 0) AS fp,
           count(*) FILTER (p < threshold_pct / 100 AND egg_week0 = 1) AS fn,
           count(*) FILTER (p < threshold_pct / 100 AND egg_week0 = 0) AS tn,
           (tp + tn) / nullif(count(row_id), 0) AS accuracy,
           fn / nullif(fn + tp, 0) AS false_negative_rate
    FROM (
        SELECT model_name, CAST(unnest(range(5, 100, 5)) AS INTEGER) AS threshold_pct
        FROM saved_models)
    LEFT JOIN {_ALL_MODEL_SCORES} USING (model_name)
    GROUP BY model_name, threshold_pct"""

_LABELLED_SCORES = (
    f"(FROM {_ALL_MODEL_SCORES} WHERE p IS NOT NULL AND egg_week0 IS NOT NULL)"
)

SCORE_CALIBRATION = f"""
    SELECT model_name, CAST(least(floor(p * 10) + 1, 10) AS INTEGER) AS band, count(*) AS n_rows,
           avg(p) AS mean_probability, avg(egg_week0) AS purchase_rate
    FROM {_LABELLED_SCORES} GROUP BY ALL"""

_ROUNDED_SCORES = (
    f"(SELECT model_name, egg_week0, round(p, 12) AS p FROM {_LABELLED_SCORES})"
)

RANKING_QUALITY = f"""
    SELECT model_name, count(*) AS n_scored, count(*) FILTER (egg_week0 = 1) AS n_purchases,
           (sum(middle_rank * egg_week0) - n_purchases * (n_purchases + 1) / 2)
               / nullif(n_purchases * (n_scored - n_purchases), 0) AS auc
    FROM (
        SELECT model_name, egg_week0,
               (rank() OVER ascending + count(*) OVER ascending) / 2 AS middle_rank
        FROM {_ROUNDED_SCORES} WINDOW ascending AS (PARTITION BY model_name ORDER BY p))
    GROUP BY model_name"""

CAMPAIGN_GAINS = f"""
    SELECT model_name, tier, count(*) AS n_rows, sum(expected) AS n_purchases,
           min(p) AS min_probability, avg(expected) / nullif(max(overall_rate), 0) AS lift,
           sum(sum(expected)) OVER (PARTITION BY model_name ORDER BY tier)
               / nullif(max(purchases), 0) AS share_reached
    FROM (
        SELECT model_name, p, avg(egg_week0) OVER (PARTITION BY model_name, p) AS expected,
               avg(egg_week0) OVER whole AS overall_rate, sum(egg_week0) OVER whole AS purchases,
               CAST(ceil(10 * row_number() OVER best_first / count(*) OVER whole) AS INT) AS tier
        FROM {_ROUNDED_SCORES}
        WINDOW whole AS (PARTITION BY model_name),
               best_first AS (PARTITION BY model_name ORDER BY p DESC))
    GROUP BY model_name, tier"""

FORECAST_BACKTEST = f"""
    WITH kept AS (
        SELECT * FROM household_weeks
        QUALIFY row_id = max(row_id) OVER (PARTITION BY household_key, week_of))
    SELECT forecast_week, count(*) AS n_forecasts, avg(p) AS mean_probability,
           avg(outcome) AS purchase_rate, avg(pow(p - outcome, 2)) AS brier,
           count(*) FILTER ({_PREDICTED_CLASS} = outcome) / count(*) AS accuracy
    FROM {scored(roll_forward_sql("kept"), "final")}
    JOIN (SELECT household_key, week_of AS forecast_week, egg_week0 AS outcome FROM kept)
        USING (household_key, forecast_week)
    WHERE p IS NOT NULL AND outcome IS NOT NULL
    GROUP BY forecast_week"""

FALSE_NEGATIVES = f"""
    SELECT row_id, household_key, week_of, p AS probability, {", ".join(NUMERIC_PREDICTORS)}
    FROM {scored("household_weeks", "initial")} WHERE egg_week0 = 1 AND p < 0.5"""


def _histogram_sql(column: str) -> str:
    return f"""
    WITH missed AS (SELECT {column}::DOUBLE AS x FROM ({FALSE_NEGATIVES}) WHERE x IS NOT NULL),
    extremes AS (SELECT min(x) AS lo, max(x) AS hi FROM missed HAVING count(*) > 0),
    bins AS (
        SELECT *, CAST(unnest(range(1, if(lo = hi, 2, 31))) AS INTEGER) AS bin FROM extremes),
    binned AS (
        SELECT x, if(lo = hi, 1, least(30, floor(30 * (x - lo) / (hi - lo)) + 1)) AS position
        FROM missed, extremes)
    SELECT bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low,
           if(bin = 30, hi, lo + bin * (hi - lo) / 30) AS bin_high, count(x) AS n_rows
    FROM bins LEFT JOIN binned ON position = bin
    GROUP BY ALL"""


FALSE_NEGATIVE_SCORE_HISTOGRAM = _histogram_sql("probability")

FALSE_NEGATIVE_FEATURE_HISTOGRAMS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feature, * FROM ({_histogram_sql(name)})"
    for name in ("line_count", "avg_basket_discount", "avg_basket_spend")
)

FALSE_NEGATIVE_CROSSTAB = f"""
    SELECT egg_week2, 1 AS egg_week0, count(*) AS n_rows
    FROM ({FALSE_NEGATIVES}) WHERE egg_week2 IS NOT NULL GROUP BY egg_week2"""
