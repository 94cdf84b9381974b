"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

Each job module keeps its own reference SQL beside its code; these fragments
spell out the feed's one-copy-per-change rule once.
"""

#: Distinct changes: one row per (file, pos, row, db, table, msg_key), values
#: of the smallest feed_offset copy, earliest arrival.
DISTINCT_CHANGES_SQL = """
SELECT source.file AS file, source.pos AS pos, source."row" AS "row",
       source.db AS db, source."table" AS "table", msg_key,
       min(feed_offset) AS feed_offset, min(arrival_ts)::TIMESTAMP AS arrival_ts,
       arg_min_null(op, feed_offset) AS op, arg_min_null(before, feed_offset) AS before,
       arg_min_null(after, feed_offset) AS after, arg_min_null(source.ts_ms, feed_offset) AS ts_ms,
       arg_min_null(source.gtid, feed_offset) AS gtid
FROM cdc_feed
WHERE op IN ('r', 'c', 'u', 'd')
GROUP BY source.file, source.pos, source."row", source.db, source."table", msg_key
"""

#: Changes whose after image holds a non-null value of the wrong JSON kind for
#: its declared column (expects a CTE ``ch`` with db, table, file, pos, row,
#: msg_key and after).
BAD_AFTER_SQL = """
SELECT DISTINCT ch.file, ch.pos, ch."row", ch.db, ch."table", ch.msg_key
FROM ch JOIN source_columns c ON c.db = ch.db AND c.table_name = ch."table"
WHERE json_exists(ch.after, '$."' || c.column_name || '"')
  AND json_type(ch.after, '$."' || c.column_name || '"') <> 'NULL'
  AND NOT (CASE
    WHEN regexp_matches(lower(regexp_extract(c.column_type, '^\\s*([A-Za-z]+)', 1)),
                        '^(tinyint|smallint|mediumint|int|integer|bigint|date|time|datetime|year)$')
      THEN json_type(ch.after, '$."' || c.column_name || '"') IN ('BIGINT', 'UBIGINT')
    WHEN regexp_matches(lower(regexp_extract(c.column_type, '^\\s*([A-Za-z]+)', 1)),
                        '^(decimal|numeric|float|double|real)$')
      THEN json_type(ch.after, '$."' || c.column_name || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    WHEN regexp_matches(lower(regexp_extract(c.column_type, '^\\s*([A-Za-z]+)', 1)), '^bit$')
      THEN json_type(ch.after, '$."' || c.column_name || '"') = 'BOOLEAN'
    ELSE json_type(ch.after, '$."' || c.column_name || '"') = 'VARCHAR' END)
"""
