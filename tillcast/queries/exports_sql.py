"""DuckDB SQL reference implementations of the export queries."""

from string import ascii_lowercase, ascii_uppercase

from tillcast.queries.shared_sql import (
    ACCEPTED_EXPORTS,
    EXPORT_FIELDS,
    SPLIT_CSV_FIELDS,
    NUMERIC_FIELDS_ARE_VALID,
    PARSED_EXPORTS,
    TYPED_FIELDS,
    lag_panel_sql,
)
from tillcast.schema import EXPORT_TYPES

INGEST_PURCHASE_CSV = f"SELECT * FROM {ACCEPTED_EXPORTS}"

INGEST_EXPORTS_BY_HEADER = f"""
    WITH lines AS (SELECT file_id, line_no, {SPLIT_CSV_FIELDS} AS cut FROM (
        SELECT file_id, line_no, CASE WHEN line_no = 1 AND line_text[1] = chr(65279)
                                      THEN line_text[2:] ELSE line_text END AS line_text
        FROM till_exports)),
    headers AS (
        SELECT file_id, [
            CASE WHEN name = 'day' THEN 'day_no' ELSE name END
            FOR name IN [translate(h, '{ascii_uppercase}', '{ascii_lowercase}') FOR h IN cut]
        ] AS names
        FROM lines WHERE line_no = 1)
    SELECT file_id, {TYPED_FIELDS}
    FROM (
        SELECT file_id, [cut[list_position(names, name)] FOR name IN {list(EXPORT_TYPES)}] AS fields
        FROM lines JOIN headers USING (file_id)
        WHERE line_no <> 1 AND len(cut) = len(names)
          AND list_has_all(names, ['household_key', 'basket_id', 'day_no', 'commodity_desc']))
    WHERE {NUMERIC_FIELDS_ARE_VALID}"""

CSV_TO_LAG_PANEL = f"""
    WITH accepted AS MATERIALIZED {ACCEPTED_EXPORTS}
    SELECT * FROM {lag_panel_sql("accepted", "last_sale")}"""

CSV_FILE_VALIDATION = f"""
    SELECT file_id, count(status) AS n_lines,
           count(*) FILTER (status = 'blank') AS n_blank,
           count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
           count(*) FILTER (status = 'bad_number') AS n_bad_number,
           count(*) FILTER (status = 'valid') AS n_valid
    FROM (SELECT DISTINCT file_id FROM purchase_csv) LEFT JOIN {PARSED_EXPORTS} USING (file_id)
    GROUP BY ALL"""

CSV_SCHEMA_INFERENCE = rf"""
    SELECT file_id, column_name,
           CASE WHEN count(text) = 0 THEN 'empty'
                WHEN count(TRY_CAST(text AS BIGINT))
                     FILTER (regexp_full_match(text, '-?[0-9]+')) = count(text) THEN 'bigint'
                WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(text) AS n_values, count(*) - count(text) AS n_missing
    FROM (
        SELECT file_id, unnest({list(EXPORT_TYPES)}) AS column_name, unnest(fields) AS text
        FROM {EXPORT_FIELDS} WHERE fields IS NOT NULL)
    GROUP BY file_id, column_name"""
