"""Reference SQL (DuckDB dialect) for date parsing and the Silver-to-Gold load.

Relative words resolve against DuckDB's current date, so these statements
describe a run whose logical time is today.
"""

_RFC = r"^(?:[A-Za-z]+,?\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4}|\d{2})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?(?:\s*(?:[+-]\d{2}:?\d{2}|[+-]\d{2}|[A-Za-z]{1,5}))?$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(?:\s*(?:[+-]\d{2}:?\d{2}|[+-]\d{2}|[A-Za-z]{1,5}))?$"


def parsed_timestamp(col: str) -> str:
    """SQL expression parsing the text column ``col`` as the warehouse cast does (zone ignored)."""
    t = f"trim(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), ' ')"

    def rfc(i):
        return f"regexp_extract({t}, '{_RFC}', {i})"

    def iso(i):
        return f"regexp_extract({t}, '{_ISO}', {i})"

    mon = f"instr('janfebmaraprmayjunjulaugsepoctnovdec', lower({rfc(2)}))"
    month = f"CASE WHEN {mon} > 0 AND ({mon} - 1) % 3 = 0 THEN ({mon} + 2) // 3 END"
    yy = f"CAST({rfc(3)} AS INTEGER)"
    year = f"CASE WHEN length({rfc(3)}) = 4 THEN {yy} WHEN {yy} < 70 THEN {yy} + 2000 ELSE {yy} + 1900 END"
    sec = f"CASE WHEN {rfc(6)} = '' THEN 0 ELSE CAST({rfc(6)} AS INTEGER) END"
    rfc_text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d', {year}, {month}, CAST({rfc(1)} AS INTEGER), "
        f"CAST({rfc(4)} AS INTEGER), CAST({rfc(5)} AS INTEGER), {sec})"
    )

    def iso_int(i):
        return f"CASE WHEN {iso(i)} = '' THEN 0 ELSE CAST({iso(i)} AS INTEGER) END"

    iso_text = (
        f"printf('%s-%s-%s %02d:%02d:%02d.%s', {iso(1)}, {iso(2)}, {iso(3)}, {iso_int(4)}, {iso_int(5)}, "
        f"{iso_int(6)}, rpad({iso(7)}, 6, '0'))"
    )
    return f"""CASE
      WHEN {col} IS NULL THEN NULL
      WHEN regexp_full_match({t}, '{_RFC}') AND ({month}) IS NOT NULL THEN TRY_CAST({rfc_text} AS TIMESTAMP)
      WHEN regexp_full_match({t}, '{_ISO}') THEN TRY_CAST({iso_text} AS TIMESTAMP)
      WHEN lower({t}) = 'now' THEN CAST(localtimestamp AS TIMESTAMP)
      WHEN lower({t}) = 'today' THEN CAST(current_date AS TIMESTAMP)
      WHEN lower({t}) = 'yesterday' THEN CAST(current_date AS TIMESTAMP) - INTERVAL 1 DAY
      WHEN lower({t}) = 'tomorrow' THEN CAST(current_date AS TIMESTAMP) + INTERVAL 1 DAY
      WHEN lower({t}) = 'epoch' THEN TIMESTAMP '1970-01-01 00:00:00'
    END"""


VALIDATED_SILVER_CTE = f"""
parsed AS (
  SELECT *, {parsed_timestamp('date')} AS date_ts, {parsed_timestamp('processed_at')} AS proc_ts
  FROM silver_articles
),
validated AS (
  SELECT batch_id, pos, id, title, author, category, content, source, url,
         date_ts AS date, proc_ts AS processed_at, processing_layer AS processed_by,
         list_filter([
           CASE WHEN id IS NULL THEN 'null_id' END,
           CASE WHEN title IS NULL THEN 'null_title' END,
           CASE WHEN length(rtrim(id, ' ')) > 255 THEN 'id_too_long' END,
           CASE WHEN length(rtrim(author, ' ')) > 255 THEN 'author_too_long' END,
           CASE WHEN length(rtrim(category, ' ')) > 100 THEN 'category_too_long' END,
           CASE WHEN length(rtrim(source, ' ')) > 100 THEN 'source_too_long' END,
           CASE WHEN length(rtrim(processing_layer, ' ')) > 100 THEN 'processed_by_too_long' END,
           CASE WHEN date IS NOT NULL AND date_ts IS NULL THEN 'bad_date' END,
           CASE WHEN processed_at IS NOT NULL AND proc_ts IS NULL THEN 'bad_processed_at' END
         ], lambda x: x IS NOT NULL) AS reasons,
         date IS NULL OR date_ts IS NOT NULL AS date_valid
  FROM parsed
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id, pos) AS rn
    FROM validated WHERE len(reasons) = 0)
  WHERE rn = 1
),
inserted AS (
  SELECT * FROM firsts WHERE id NOT IN (SELECT id FROM gold_articles)
)"""

_GOLD_COLS = "id, title, author, category, content, source, url, date, processed_at, processed_by"

PUBDATE_PARSE_SQL = f"""
WITH {VALIDATED_SILVER_CTE}
SELECT batch_id, pos, date AS date_ts, date_valid FROM validated"""

GOLD_PROJECT_SQL = f"""
WITH {VALIDATED_SILVER_CTE}
SELECT batch_id, pos, {_GOLD_COLS} FROM validated"""

GOLD_CONSTRAINTS_SQL = f"""
WITH {VALIDATED_SILVER_CTE}
SELECT batch_id, pos, id, reasons FROM validated WHERE len(reasons) > 0"""

GOLD_INSERT_IF_ABSENT_SQL = f"""
WITH {VALIDATED_SILVER_CTE}
SELECT id, batch_id, pos, title, author, category, content, source, url, date, processed_at, processed_by
FROM inserted"""

LOAD_AUDIT_SQL = f"""
WITH {VALIDATED_SILVER_CTE},
per_batch AS (
  SELECT batch_id, count(*) AS processed, count(*) FILTER (WHERE len(reasons) > 0) AS rejected
  FROM validated GROUP BY batch_id),
ins AS (SELECT batch_id, count(*) AS inserted FROM inserted GROUP BY batch_id)
SELECT p.batch_id, processed, coalesce(inserted, 0) AS inserted,
       processed - coalesce(inserted, 0) - rejected AS skipped, rejected
FROM per_batch p LEFT JOIN ins USING (batch_id)"""

SILVER_TO_GOLD_SQL = f"""
WITH {VALIDATED_SILVER_CTE}
SELECT {_GOLD_COLS} FROM gold_articles
UNION ALL
SELECT {_GOLD_COLS} FROM inserted"""

GOLD_REPLAY_REBUILD_SQL = f"""
WITH {VALIDATED_SILVER_CTE}
SELECT {_GOLD_COLS} FROM firsts"""

SILVER_REJECT_REASONS_SQL = f"""
WITH {VALIDATED_SILVER_CTE},
exploded AS (SELECT batch_id, unnest(reasons) AS reason FROM validated WHERE len(reasons) > 0)
SELECT reason, count(*) AS rows, count(DISTINCT batch_id) AS batches FROM exploded GROUP BY reason"""

_COMPARED = _GOLD_COLS.split(", ")[1:]
_CHANGED = ", ".join(
    f"CASE WHEN NOT bool_or(g.{c} IS NOT DISTINCT FROM n.{c}) THEN '{c}' END" for c in _COMPARED)

GOLD_RELEASE_SQL = f"""
WITH {VALIDATED_SILVER_CTE},
compared AS (
  SELECT g.id, count(*) AS live_rows, count(n.id) > 0 AS kept, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS columns
  FROM gold_articles g LEFT JOIN firsts n ON g.id = n.id GROUP BY g.id)
SELECT id, CASE WHEN kept THEN 'changed' ELSE 'removed' END AS change,
       CASE WHEN kept THEN columns ELSE [] END AS changed_columns, live_rows
FROM compared WHERE NOT kept OR len(columns) > 0
UNION ALL
SELECT id, 'added', [], 0 FROM firsts WHERE id NOT IN (SELECT id FROM gold_articles)"""
