"""DuckDB SQL reference implementation of the design matrix. Model fits have no SQL equivalent."""

from tillcast.schema import DEMOGRAPHICS, LABEL, NUMERIC_PREDICTORS

_IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in (LABEL, *NUMERIC_PREDICTORS, *DEMOGRAPHICS)
)
_FACTOR_LEVELS = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS {name}_levels" for name in DEMOGRAPHICS
)
_NUMERIC_FEATURES = ", ".join(f"{name}::DOUBLE" for name in NUMERIC_PREDICTORS)
_INDICATOR_FEATURES = " || ".join(
    f"[CAST(known = {name} AS DOUBLE) FOR known IN {name}_levels[2:]]"
    for name in DEMOGRAPHICS
)

DESIGN_MATRIX = f"""
    WITH kept AS (SELECT * FROM household_weeks WHERE {_IS_COMPLETE})
    SELECT row_id, egg_week0 AS label, [{_NUMERIC_FEATURES}] || {_INDICATOR_FEATURES} AS features
    FROM kept, (SELECT {_FACTOR_LEVELS} FROM kept)"""
