"""Shared pieces of the DuckDB statements that state the jobs' results.

The statements run over the same tables registered as views under their
names.  They are written independently of the Spark plans, as plain SQL over
the raw tables, so that a job and its statement check each other.
"""

from __future__ import annotations

# Whole start second, its UTC date label and the timestamp of a second.
SEC = "CAST(floor(ts) AS BIGINT)"
DATE_LABEL = f"strftime(make_timestamp({SEC} * 1000000), '%d.%m.%y')"
TIME_LABEL = f"strftime(make_timestamp({SEC} * 1000000), '%H:%M:%S')"
MINUTE_TS = f"make_timestamp(CAST(floor({SEC} / 60) AS BIGINT) * 60 * 1000000)"

# Substring rule: syn when the state contains S0 or REJ, ack when a known
# state contains neither.
SYN = "(contains(conn_state, 'S0') OR contains(conn_state, 'REJ'))"
ACK = f"(conn_state IS NOT NULL AND NOT {SYN})"

# The reputation table: cache rows (one per ip: smallest country, then
# rating, NULLs last) plus, for uncached ips, their earliest usable answer
# (then the smallest body).  The rating is the verdict with the largest
# integer count, the first in the body on a tie.
REPUTATION_CTES = """
answer_attrs AS (
  SELECT row_number() OVER () AS rid, ip, fetched_at, body,
         json_extract(body, '$.data.attributes') AS attrs
  FROM reputation_responses
  WHERE status = 200 AND json_valid(body)),
answer_stats AS (
  SELECT rid, ip, fetched_at, body, attrs, json_extract(attrs, '$.last_analysis_stats') AS stats
  FROM answer_attrs),
answer_keys AS (
  SELECT rid, ip, fetched_at, body, attrs, stats,
         unnest(json_keys(stats)) AS key, unnest(range(1, len(json_keys(stats)) + 1)) AS pos
  FROM answer_stats
  WHERE json_type(stats) = 'OBJECT'),
answer_counts AS (
  SELECT rid, ip, fetched_at, body, attrs, key, pos,
         CAST(json_extract(stats, '$."' || key || '"') AS BIGINT) AS cnt
  FROM answer_keys
  WHERE json_type(json_extract(stats, '$."' || key || '"')) IN ('UBIGINT', 'BIGINT')),
answers AS (
  SELECT rid, ip, fetched_at, body,
         coalesce(any_value(json_extract_string(attrs, '$.country')), 'unfound') AS country,
         arg_min(key, [-cnt, pos]) AS rating
  FROM answer_counts
  GROUP BY rid, ip, fetched_at, body),
cache_one AS (
  SELECT ip, country, rating FROM (
    SELECT ip, country, rating,
           row_number() OVER (PARTITION BY ip ORDER BY country ASC NULLS LAST, rating ASC NULLS LAST) AS rn
    FROM reputation_cache) AS t
  WHERE rn = 1),
answer_one AS (
  SELECT ip, country, rating FROM (
    SELECT ip, country, rating, row_number() OVER (PARTITION BY ip ORDER BY fetched_at, body) AS rn
    FROM answers) AS t
  WHERE rn = 1),
new_entries AS (
  SELECT a.ip, a.country, a.rating FROM answer_one a
  WHERE NOT EXISTS (SELECT 1 FROM reputation_cache c WHERE c.ip = a.ip)),
reputation AS (
  SELECT ip, country, rating FROM cache_one
  UNION ALL
  SELECT ip, country, rating FROM new_entries)"""

# Connections in the 18-column layout with both ends enriched, plus ts.
_ENRICHED_TEMPLATE = f"""
enriched AS (
  SELECT c.uid, {DATE_LABEL} AS date, {TIME_LABEL} AS time,
         c.id_orig_h AS src, c.id_orig_p AS src_port, c.orig_ip_bytes, c.local_orig AS is_local_src,
         CASE WHEN c.local_orig THEN 'local' ELSE rs.rating END AS rating_src,
         CASE WHEN c.local_orig THEN 'local' ELSE rs.country END AS country_src,
         c.id_resp_h AS dst, c.id_resp_p AS dst_port, c.resp_ip_bytes, c.local_resp AS is_local_dst,
         CASE WHEN c.local_resp THEN 'local' ELSE rd.rating END AS rating_dst,
         CASE WHEN c.local_resp THEN 'local' ELSE rd.country END AS country_dst,
         c.proto AS protocol, c.conn_state, c.history, c.ts, rs.rating AS source_rating{{extra}}
  FROM conn_log c
  LEFT JOIN reputation rs ON c.id_orig_h = rs.ip
  LEFT JOIN reputation rd ON c.id_resp_h = rd.ip)"""
ENRICHED_CTE = _ENRICHED_TEMPLATE.replace("{extra}", "")


def enriched_cte(source: str, extra: str = "") -> str:
    """``enriched`` over another relation with the conn_log record columns."""
    return _ENRICHED_TEMPLATE.replace("FROM conn_log c", f"FROM {source} c").replace("{extra}", extra)

CONNECTION_COLUMNS_SQL = (
    "uid, date, time, src, src_port, orig_ip_bytes, is_local_src, rating_src, country_src, "
    "dst, dst_port, resp_ip_bytes, is_local_dst, rating_dst, country_dst, protocol, conn_state, history"
)

# Pair totals under the exact rule.
PAIRS_CTE = """
pairs AS (
  SELECT id_orig_h AS src, id_resp_h AS dst,
         count(*) FILTER (WHERE conn_state IN ('S0', 'REJ')) AS syn_count,
         count(*) FILTER (WHERE conn_state IS NULL OR conn_state NOT IN ('S0', 'REJ')) AS ack_count,
         count(*) AS request_freq
  FROM conn_log GROUP BY id_orig_h, id_resp_h),
pair_totals AS (
  SELECT src, dst, syn_count, ack_count,
         CASE WHEN ack_count = 0 THEN CAST(syn_count AS DOUBLE) ELSE syn_count / ack_count END AS syn_ack_ratio,
         request_freq
  FROM pairs)"""

# Source-country counts and tiers.
COUNTRY_CTES = """
country_counts AS (
  SELECT country_src, count(*) AS ip_count FROM enriched
  WHERE country_src IS NOT NULL AND country_src NOT IN ('local', 'unfound')
  GROUP BY country_src),
country_tiers AS (
  SELECT country_src, ip_count,
         CASE WHEN ip_count * n <= t THEN 'small' WHEN 5 * ip_count * n <= 8 * t THEN 'medium' ELSE 'big' END AS tier
  FROM country_counts, (SELECT count(*) AS n, sum(ip_count) AS t FROM country_counts) AS totals)"""

GAZETTEER_CTES = """
anchors AS (
  SELECT country_name, name, lat, long FROM (
    SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY city_id) AS rn
    FROM cities WHERE capital = 1 OR pop > 500000) AS t
  WHERE rn = 1),
gazetteer AS (
  SELECT p.country_name, a.lat, a.long, a.name, p.iso2c AS code
  FROM (SELECT DISTINCT country_name, iso2c FROM country_codes WHERE iso2c IS NOT NULL) AS p
  JOIN anchors a ON a.country_name = p.country_name)"""

# Log lines parsed by their file's first '#fields' header; the data lines
# that pass every check become records with the conn_log column names.
_REQUIRED = ["ts", "uid", "id.orig_h", "id.orig_p", "id.resp_h", "id.resp_p", "proto", "conn_state",
             "local_orig", "local_resp", "history", "orig_ip_bytes", "resp_ip_bytes"]


def _field(name: str) -> str:
    return f"nullif(vals[list_position(fields, '{name}')], '-')"


def _ok(name: str, kind: str) -> str:
    v = _field(name)
    if kind == "decimal":
        test = f"regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?') AND TRY_CAST({v} AS DOUBLE) IS NOT NULL"
    elif kind in ("INTEGER", "BIGINT"):
        test = f"regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {kind}) IS NOT NULL"
    else:
        test = f"{v} IN ('T', 'F')"
    return f"({v} IS NULL OR coalesce({test}, false))"


_CHECKS = " AND ".join(
    _ok(n, k)
    for n, k in [("ts", "decimal"), ("id.orig_p", "INTEGER"), ("id.resp_p", "INTEGER"),
                 ("orig_ip_bytes", "BIGINT"), ("resp_ip_bytes", "BIGINT"),
                 ("local_orig", "bool"), ("local_resp", "bool")]
)
_REQUIRED_LIST = "[" + ", ".join(f"'{n}'" for n in _REQUIRED) + "]"

LOG_PARSE_CTES = f"""
log_files AS (SELECT DISTINCT file FROM log_lines),
log_headers AS (
  SELECT file, string_split(arg_min(line, line_no), chr(9))[2:] AS fields
  FROM log_lines WHERE starts_with(line, '#fields') GROUP BY file),
good_files AS (
  SELECT f.file, h.fields FROM log_files f JOIN log_headers h USING (file)
  WHERE suffix(f.file, '.log') AND list_has_all(h.fields, {_REQUIRED_LIST})),
data_lines AS (
  SELECT l.file, l.line_no, g.fields, string_split(l.line, chr(9)) AS vals
  FROM log_lines l JOIN good_files g USING (file)
  WHERE NOT starts_with(l.line, '#') AND l.line <> ''),
checked_lines AS (
  SELECT *, len(vals) = len(fields) AS count_ok,
         CASE WHEN len(vals) = len(fields) THEN {_CHECKS} END AS values_ok
  FROM data_lines),
log_rejects AS (
  SELECT file, CAST(NULL AS BIGINT) AS line_no, 'extension' AS reason FROM log_files WHERE NOT suffix(file, '.log')
  UNION ALL
  SELECT f.file, NULL, 'missing_field' FROM log_files f LEFT JOIN log_headers h USING (file)
  WHERE suffix(f.file, '.log') AND (h.fields IS NULL OR NOT list_has_all(h.fields, {_REQUIRED_LIST}))
  UNION ALL
  SELECT file, line_no, 'field_count' FROM checked_lines WHERE NOT count_ok
  UNION ALL
  SELECT file, line_no, 'bad_value' FROM checked_lines WHERE count_ok AND NOT values_ok),
parsed_logs AS (
  SELECT file AS source_file, line_no,
         CAST({_field('ts')} AS DOUBLE) AS ts, {_field('uid')} AS uid,
         {_field('id.orig_h')} AS id_orig_h, CAST({_field('id.orig_p')} AS INTEGER) AS id_orig_p,
         {_field('id.resp_h')} AS id_resp_h, CAST({_field('id.resp_p')} AS INTEGER) AS id_resp_p,
         {_field('proto')} AS proto, {_field('conn_state')} AS conn_state,
         {_field('local_orig')} = 'T' AS local_orig, {_field('local_resp')} = 'T' AS local_resp,
         {_field('history')} AS history,
         CAST({_field('orig_ip_bytes')} AS BIGINT) AS orig_ip_bytes,
         CAST({_field('resp_ip_bytes')} AS BIGINT) AS resp_ip_bytes
  FROM checked_lines WHERE count_ok AND values_ok)"""


def _export_number(col: str, kind: str) -> str:
    v = f"nullif({col}, 'NA')"
    return (f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS {kind}) "
            f"WHEN regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"AND TRY_CAST({v} AS DECIMAL(38,10)) = floor(TRY_CAST({v} AS DECIMAL(38,10))) "
            f"THEN TRY_CAST(floor(TRY_CAST({v} AS DECIMAL(38,10))) AS {kind}) END")


def _export_bool(col: str) -> str:
    return f"CASE {col} WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END"


_EXPORT_TYPED = {
    "src_port": _export_number("src_port", "INTEGER"),
    "orig_ip_bytes": _export_number("orig_ip_bytes", "BIGINT"),
    "is_local_src": _export_bool("is_local_src"),
    "dst_port": _export_number("dst_port", "INTEGER"),
    "resp_ip_bytes": _export_number("resp_ip_bytes", "BIGINT"),
    "is_local_dst": _export_bool("is_local_dst"),
}
_EXPORT_COLUMNS = ["uid", "date", "time", "src", "src_port", "orig_ip_bytes", "is_local_src", "rating_src",
                   "country_src", "dst", "dst_port", "resp_ip_bytes", "is_local_dst", "rating_dst",
                   "country_dst", "protocol", "conn_state", "history"]


def _export_expr(col: str) -> str:
    if col in _EXPORT_TYPED:
        return f"{_EXPORT_TYPED[col]} AS {col}"
    if col.startswith("country_"):
        return col
    return f"nullif({col}, 'NA') AS {col}"


_EXPORT_BAD = " OR ".join(
    f"(coalesce({c}, 'NA') <> 'NA' AND ({_EXPORT_TYPED[c]}) IS NULL)" for c in _EXPORT_TYPED
)

EXPORT_CTES = f"""
typed_exports AS (
  SELECT file, {", ".join(_export_expr(c) for c in _EXPORT_COLUMNS)}, {_EXPORT_BAD} AS bad
  FROM processed_exports)"""
