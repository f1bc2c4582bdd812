"""DuckDB SQL stating what the CSV shape and emptiness checks return.

Only quotes, commas and missing-value tokens matter to these checks, and all
are ASCII, so the raw bytes are read through DuckDB's text cast (which writes
other bytes, and the double quote, as escapes; the quote is restored).
"""

from starmart.functions.text import NA_TOKENS

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

CSV_RECORDS_CTES = r"""
lines AS (SELECT line_id, file_name, line_no, load_date,
                 replace(CAST(raw AS VARCHAR), '\x22', '"') AS t FROM csv_lines),
counted AS (SELECT *, length(t) - length(replace(t, '"', '')) AS quotes FROM lines),
placed AS (SELECT *, coalesce(sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM counted),
flagged AS (SELECT *, before % 2 = 1 AS continues, (before % 2 = 0 AND line_no > 1 AND t <> '') AS starts FROM placed),
numbered AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS rec
             FROM flagged WHERE continues OR starts),
records AS (SELECT file_name, rec, string_agg(t, chr(10) ORDER BY line_no) AS text FROM numbered WHERE rec > 0 GROUP BY ALL),
split AS (SELECT file_name, regexp_extract_all(',' || text, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1) AS fs FROM records),
shaped AS (SELECT file_name, len(fs) AS n,
                  len(list_filter(fs, lambda f: (CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                      THEN replace(f[2:-2], '""', '"') ELSE f END) IN (""" + _NA_LIST + r"""))) AS nulls
           FROM split),
files AS (SELECT file_name, min(load_date) AS load_date FROM csv_lines GROUP BY file_name)
"""

CSV_SHAPE_CHECK_SQL = f"""WITH {CSV_RECORDS_CTES}
SELECT f.file_name, f.load_date, count(s.n) AS records,
       count(*) FILTER (WHERE s.n < 8) AS short_records, count(*) FILTER (WHERE s.n > 8) AS long_records,
       coalesce(sum(s.nulls), 0)::BIGINT AS null_fields, count(*) FILTER (WHERE s.n > 8) > 0 AS rejected
FROM files f LEFT JOIN shaped s USING (file_name) GROUP BY f.file_name, f.load_date"""

CHECK_NOT_EMPTY_SQL = f"""WITH {CSV_RECORDS_CTES}
SELECT file_name, load_date FROM files WHERE file_name NOT IN (SELECT file_name FROM shaped)"""
