"""The queries restated as plain SQL for DuckDB, over views named after the
archive tables (``traffic_lines``, ``vpn_lines``, ``traffic_records``).

They are a second, independent statement of what each job returns: row by
row, with window functions where the Spark jobs use aggregates and ordered
buckets.  The test suite runs both and compares the results.  Approximate
jobs have no entry here.
"""

from __future__ import annotations

from fwlens.functions.fields import QUOTED_TOKEN, TRAFFIC_KEYS, VPN_KEYS, WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_SPACES = "'" + " " * len(WHITESPACE) + "'"


def _spaced(col: str) -> str:
    return f"(' ' || translate({col}, {_WS}, {_SPACES}))"


def _field(sp: str, key: str) -> str:
    return f"CASE WHEN contains({sp}, ' {key}=') THEN trim(regexp_extract({sp}, '.* {key}=([^ ]*)', 1), '\"') END"


def _quoted_field(tokens: str, key: str) -> str:
    last = f"list_filter({tokens}, lambda t: starts_with(t, '{key}='))[-1]"
    return f"trim(substr({last}, {len(key) + 2}), '\"')"


def _int(x: str) -> str:
    return rf"TRY_CAST(regexp_extract({x}, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)"


def _time(d: str, t: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({d}, '\d{{4}}-\d{{2}}-\d{{2}}') "
        rf"AND regexp_full_match({t}, '\d{{1,2}}:\d{{1,2}}:\d{{1,2}}') "
        f"THEN try_strptime({d} || ' ' || {t}, '%Y-%m-%d %H:%M:%S') END"
    )


def _fields_cte(table: str, keys, quote_aware: bool = False, extra: str = "") -> str:
    """``fields``: the table's columns plus one string column per key."""
    if quote_aware:
        inner = f"SELECT *, regexp_extract_all({_spaced('line')}, '{QUOTED_TOKEN}') AS toks FROM {table}"
        cols = ", ".join(f"{_quoted_field('toks', k)} AS \"{k}\"" for k in keys)
    else:
        inner = f"SELECT *, {_spaced('line')} AS sp FROM {table}"
        cols = ", ".join(f"{_field('sp', k)} AS \"{k}\"" for k in keys)
    return f"fields AS (SELECT line_id, source, pos, line, {cols}{extra} FROM ({inner}))"


_KEY = "session_id, src_ip, dst_ip, src_port, dst_port, protocol"
_EVENT_COLS = f"log_time, {_KEY}, service, duration_s, bytes_sent, bytes_received"


def _typed_traffic(src: str, service_default: bool = True) -> str:
    service = "coalesce(service, 'unknown')" if service_default else "service"
    return (
        f"{_time('date', 'time')} AS log_time, {_int('sessionid')} AS session_id, srcip AS src_ip, "
        f"dstip AS dst_ip, {_int('srcport')} AS src_port, {_int('dstport')} AS dst_port, "
        f"{_int('proto')} AS protocol, {service} AS service, {_int('duration')} AS duration_s, "
        f"{_int('sentbyte')} AS bytes_sent, {_int('rcvdbyte')} AS bytes_received"
    )


def _traffic_ctes(extra_keys=()) -> str:
    keys = tuple(dict.fromkeys((*TRAFFIC_KEYS, *extra_keys)))
    extra = "".join(f", \"{k}\"" for k in extra_keys)
    return (
        f"WITH {_fields_cte('traffic_lines', keys)}, "
        f"events AS (SELECT line_id, source, pos, devname, tz{extra}, {_typed_traffic('fields')} FROM fields "
        "WHERE sessionid IS NOT NULL AND srcip IS NOT NULL AND dstip IS NOT NULL), "
        f"complete AS (SELECT * FROM events WHERE session_id IS NOT NULL AND src_ip IS NOT NULL "
        "AND dst_ip IS NOT NULL AND src_port IS NOT NULL AND dst_port IS NOT NULL AND protocol IS NOT NULL), "
        f"detail AS (SELECT {_EVENT_COLS}{extra} FROM complete QUALIFY row_number() OVER (PARTITION BY {_KEY} "
        "ORDER BY log_time DESC NULLS FIRST, duration_s DESC NULLS LAST, bytes_sent DESC NULLS LAST, "
        f"bytes_received DESC NULLS LAST, service DESC NULLS LAST{''.join(f', {k} DESC NULLS LAST' for k in extra_keys)}) = 1) "
    )


def _vpn_ctes(table: str = "vpn_lines", quote_aware: bool = False) -> str:
    return (
        f"WITH {_fields_cte(table, VPN_KEYS, quote_aware)}, "
        f"events AS (SELECT line_id, source, pos, devname, {_time('date', 'time')} AS login_time, "
        f"{_int('tunnelid')} AS tunnel_id, \"user\" AS user_name, remip AS remote_ip, action, reason "
        "FROM fields WHERE \"user\" IS NOT NULL AND remip IS NOT NULL AND \"time\" IS NOT NULL), "
        "logins AS (SELECT * FROM events WHERE action IN ('ssl-login-fail', 'tunnel-up')) "
    )


_VPN_SUMMARY_SELECT = (
    "SELECT remote_ip, CAST(count_if(action = 'ssl-login-fail') AS BIGINT) AS total_failures, "
    "CAST(count_if(action = 'tunnel-up') AS BIGINT) AS total_success, "
    "min(CASE WHEN action = 'ssl-login-fail' THEN login_time END) AS earliest_fail, "
    "max(CASE WHEN action = 'ssl-login-fail' THEN login_time END) AS latest_fail "
    "FROM logins WHERE remote_ip IS NOT NULL GROUP BY remote_ip"
)

_TRAFFIC_SUMMARY_SELECT = (
    "SELECT src_ip, dst_ip, service, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS total_bytes_sent, "
    "CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS total_bytes_received, "
    "CAST(count(*) AS BIGINT) AS total_sessions, min(log_time) AS first_log_time, max(log_time) AS last_log_time "
    "FROM detail GROUP BY src_ip, dst_ip, service"
)

_HOUR = "time_bucket(INTERVAL 1 HOUR, {})"

# ---------------------------------------------------------------- lines ----

SCAN_FILE_SQL = (
    "SELECT line_id, pos, line FROM traffic_lines WHERE source = '/archive/fw-core-01/forward_traffic.log'"
)

SCAN_DIRECTORY_SQL = (
    "SELECT regexp_extract(source, '^(.*)/[^/]*$', 1) AS folder, source, line_id, pos, line "
    "FROM traffic_lines WHERE ends_with(regexp_extract(source, '[^/]*$', 0), '.log')"
)

EXTRACT_FIELDS_SQL = (
    f"WITH {_fields_cte('traffic_lines', TRAFFIC_KEYS)} "
    f"SELECT line_id, {', '.join(chr(34) + k + chr(34) for k in TRAFFIC_KEYS)} FROM fields"
)

EXTRACT_FIELDS_QUOTE_AWARE_SQL = (
    f"WITH {_fields_cte('traffic_lines', TRAFFIC_KEYS, quote_aware=True)} "
    f"SELECT line_id, {', '.join(chr(34) + k + chr(34) for k in TRAFFIC_KEYS)} FROM fields"
)

FIELD_MAP_SQL = (
    f"WITH toks AS (SELECT line_id, unnest(string_split({_spaced('line')}, ' ')) AS tok, "
    "generate_subscripts(string_split(" + _spaced("line") + ", ' '), 1) AS i FROM traffic_lines), "
    "kv AS (SELECT line_id, i, split_part(tok, '=', 1) AS field_key, "
    "trim(substr(tok, strpos(tok, '=') + 1), '\"') AS field_value FROM toks WHERE contains(tok, '=')) "
    "SELECT line_id, field_key, field_value FROM kv "
    "QUALIFY row_number() OVER (PARTITION BY line_id, field_key ORDER BY i DESC) = 1"
)

DEDUP_LINES_SQL = (
    "SELECT line_id, source, pos, line FROM traffic_lines "
    "QUALIFY row_number() OVER (PARTITION BY line ORDER BY source, pos, line_id) = 1"
)

TIMEZONE_LABEL_SQL = (
    "WITH z AS (SELECT source, pos, regexp_extract(" + _spaced("line") + r", ' tz=\"*([+-]\d\d)00', 1) AS g "
    "FROM traffic_lines) "
    "SELECT coalesce((SELECT 'UTC' || substr(g, 1, 1) || CAST(CAST(substr(g, 2, 2) AS INTEGER) AS VARCHAR) "
    "FROM z WHERE g <> '' ORDER BY source, pos LIMIT 1), 'UTC') AS label"
)

# ------------------------------------------------------------------ VPN ----

VPN_EVENTS_SQL = _vpn_ctes() + (
    "SELECT line_id, login_time, tunnel_id, user_name, remote_ip, action, reason FROM events"
)

VPN_DETAIL_SQL = _vpn_ctes() + "SELECT login_time, tunnel_id, user_name, remote_ip, action, reason FROM logins"

VPN_SUMMARY_SQL = _vpn_ctes() + _VPN_SUMMARY_SELECT

VPN_SUMMARY_QUOTE_AWARE_SQL = _vpn_ctes(quote_aware=True) + _VPN_SUMMARY_SELECT

VPN_FAILURE_RANKING_SQL = _vpn_ctes() + (
    f", s AS ({_VPN_SUMMARY_SELECT}) SELECT CAST(row_number() OVER (ORDER BY total_failures DESC, remote_ip) "
    "AS BIGINT) AS rank, * FROM s"
)

VPN_FAILURE_REASONS_SQL = _vpn_ctes() + (
    "SELECT reason, CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT remote_ip) AS BIGINT) "
    "AS distinct_remote_ips, CAST(count(DISTINCT user_name) AS BIGINT) AS distinct_users "
    "FROM logins WHERE action = 'ssl-login-fail' GROUP BY reason"
)

VPN_HOURLY_OUTCOMES_SQL = _vpn_ctes() + (
    f"SELECT {_HOUR.format('login_time')} AS hour_start, "
    "CAST(count_if(action = 'ssl-login-fail') AS BIGINT) AS failures, "
    "CAST(count_if(action = 'tunnel-up') AS BIGINT) AS successes, "
    "CAST(count(DISTINCT remote_ip) AS BIGINT) AS distinct_remote_ips "
    "FROM logins WHERE login_time IS NOT NULL GROUP BY 1"
)

VPN_USER_ACTIVITY_SQL = _vpn_ctes() + (
    "SELECT user_name, CAST(count_if(action = 'ssl-login-fail') AS BIGINT) AS failures, "
    "CAST(count_if(action = 'tunnel-up') AS BIGINT) AS successes, "
    "CAST(count(DISTINCT remote_ip) AS BIGINT) AS distinct_remote_ips, "
    "min(CASE WHEN action = 'tunnel-up' THEN login_time END) AS first_success, "
    "max(CASE WHEN action = 'tunnel-up' THEN login_time END) AS last_success "
    "FROM logins WHERE user_name IS NOT NULL GROUP BY user_name"
)

VPN_DEVICE_OUTCOMES_SQL = _vpn_ctes() + (
    "SELECT devname, CAST(count_if(action = 'ssl-login-fail') AS BIGINT) AS failures, "
    "CAST(count_if(action = 'tunnel-up') AS BIGINT) AS successes, "
    "CAST(count(DISTINCT remote_ip) AS BIGINT) AS distinct_remote_ips FROM logins GROUP BY devname"
)

VPN_TUNNEL_SESSIONS_SQL = _vpn_ctes() + (
    ", t AS (SELECT * FROM events WHERE tunnel_id IS NOT NULL AND tunnel_id <> 0 AND login_time IS NOT NULL "
    "AND action IN ('tunnel-up', 'tunnel-down')), "
    "g AS (SELECT tunnel_id, min(CASE WHEN action = 'tunnel-up' THEN login_time END) AS up_time, "
    "max(CASE WHEN action = 'tunnel-down' THEN login_time END) AS down_time, "
    "CAST(count_if(action = 'tunnel-up') AS BIGINT) AS ups, CAST(count_if(action = 'tunnel-down') AS BIGINT) AS downs "
    "FROM t GROUP BY tunnel_id HAVING ups > 0 AND downs > 0) "
    "SELECT g.tunnel_id, (SELECT min(user_name) FROM t WHERE t.tunnel_id = g.tunnel_id AND t.action = 'tunnel-up' "
    "AND t.login_time = g.up_time) AS user_name, up_time, down_time, "
    "CASE WHEN date_diff('second', up_time, down_time) >= 0 THEN date_diff('second', up_time, down_time) END "
    "AS duration_s, ups, downs FROM g"
)

BRUTE_FORCE_WINDOWS_SQL = _vpn_ctes() + (
    "SELECT remote_ip, time_bucket(INTERVAL 10 MINUTE, login_time) AS window_start, "
    "time_bucket(INTERVAL 10 MINUTE, login_time) + INTERVAL 10 MINUTE AS window_end, "
    "CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT user_name) AS BIGINT) AS distinct_users "
    "FROM events WHERE action = 'ssl-login-fail' AND login_time IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 10"
)

PASSWORD_SPRAY_SOURCES_SQL = _vpn_ctes() + (
    "SELECT remote_ip, CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT user_name) AS BIGINT) "
    "AS distinct_users, min(login_time) AS first_fail, max(login_time) AS last_fail FROM logins "
    "WHERE action = 'ssl-login-fail' GROUP BY remote_ip HAVING count(DISTINCT user_name) >= 10"
)

SUCCESS_AFTER_FAILURES_SQL = _vpn_ctes() + (
    ", s AS (SELECT * FROM logins WHERE action = 'tunnel-up' AND login_time IS NOT NULL), "
    "f AS (SELECT remote_ip, login_time FROM logins WHERE action = 'ssl-login-fail' AND login_time IS NOT NULL) "
    "SELECT s.remote_ip, s.user_name, s.login_time, s.tunnel_id, "
    "(SELECT CAST(count(*) AS BIGINT) FROM f WHERE f.remote_ip = s.remote_ip "
    "AND f.login_time >= s.login_time - INTERVAL 3600 SECOND AND f.login_time < s.login_time) AS prior_failures "
    "FROM s WHERE prior_failures >= 5"
)

NEW_REMOTE_IPS_DAILY_SQL = _vpn_ctes() + (
    ", per_ip AS (SELECT remote_ip, min(login_time) AS first_seen, bool_or(action = 'ssl-login-fail') AS failed "
    "FROM events WHERE remote_ip IS NOT NULL AND login_time IS NOT NULL GROUP BY remote_ip) "
    "SELECT CAST(first_seen AS DATE) AS day, CAST(count(*) AS BIGINT) AS new_remote_ips, "
    "CAST(count_if(coalesce(failed, false)) AS BIGINT) AS new_failing_ips FROM per_ip GROUP BY 1"
)

REJECTED_VPN_LINES_SQL = (
    f"WITH {_fields_cte('vpn_lines', VPN_KEYS)}, "
    "r AS (SELECT line_id, source, pos, CASE WHEN \"user\" IS NULL OR remip IS NULL OR \"time\" IS NULL "
    f"THEN 'no_record' WHEN {_time('date', 'time')} IS NULL THEN 'bad_time' END AS reject_reason, line FROM fields) "
    "SELECT line_id, source, pos, reject_reason AS reason, line FROM r WHERE reject_reason IS NOT NULL"
)

# -------------------------------------------------------------- traffic ----

TRAFFIC_EVENTS_SQL = _traffic_ctes() + f"SELECT line_id, {_EVENT_COLS} FROM events"

TRAFFIC_DETAIL_SQL = _traffic_ctes() + f"SELECT {_EVENT_COLS} FROM detail"

TRAFFIC_SUMMARY_SQL = _traffic_ctes() + _TRAFFIC_SUMMARY_SELECT

FLOW_RANKING_BY_BYTES_SQL = _traffic_ctes() + (
    f", s AS ({_TRAFFIC_SUMMARY_SELECT}) SELECT CAST(row_number() OVER (ORDER BY total_bytes_sent DESC, "
    "src_ip, dst_ip, service) AS BIGINT) AS rank, * FROM s"
)

BYTE_DECREASES_SQL = _traffic_ctes() + (
    ", w AS (SELECT " + _KEY + ", log_time, "
    "last_value(bytes_sent IGNORE NULLS) OVER o AS prev_bytes_sent, bytes_sent, "
    "last_value(bytes_received IGNORE NULLS) OVER o AS prev_bytes_received, bytes_received "
    "FROM complete WHERE log_time IS NOT NULL WINDOW o AS (PARTITION BY " + _KEY + " ORDER BY log_time "
    "ASC NULLS FIRST, duration_s ASC NULLS FIRST, bytes_sent ASC NULLS FIRST, bytes_received ASC NULLS FIRST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) "
    "SELECT * FROM w WHERE bytes_sent < prev_bytes_sent OR bytes_received < prev_bytes_received"
)

SERVICE_FOR_PORT_SQL = _traffic_ctes() + (
    "SELECT line_id, dst_port, coalesce(CASE dst_port WHEN 21 THEN 'FTP' WHEN 22 THEN 'SSH' WHEN 25 THEN 'SMTP' "
    "WHEN 53 THEN 'DNS' WHEN 80 THEN 'HTTP' WHEN 110 THEN 'POP3' WHEN 123 THEN 'NTP' WHEN 143 THEN 'IMAP' "
    "WHEN 443 THEN 'HTTPS' WHEN 500 THEN 'IPSec' WHEN 1521 THEN 'Oracle DB' WHEN 1723 THEN 'PPTP' "
    "WHEN 3306 THEN 'MySQL' WHEN 3389 THEN 'RDP' WHEN 5060 THEN 'SIP' END, 'unknown') AS port_service FROM events"
)

REJECTED_LINES_SQL = (
    f"WITH {_fields_cte('traffic_lines', TRAFFIC_KEYS)}, "
    f"t AS (SELECT line_id, source, pos, line, sessionid, srcip, dstip, {_typed_traffic('fields')} FROM fields) "
    "SELECT line_id, source, pos, CASE WHEN sessionid IS NULL OR srcip IS NULL OR dstip IS NULL THEN 'no_record' "
    "WHEN session_id IS NULL OR src_ip IS NULL OR dst_ip IS NULL OR src_port IS NULL OR dst_port IS NULL "
    "OR protocol IS NULL THEN 'bad_key' WHEN log_time IS NULL THEN 'bad_time' END AS reason, line FROM t "
    "WHERE reason IS NOT NULL"
)

TOP_TALKERS_SQL = _traffic_ctes() + (
    ", s AS (SELECT src_ip, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent, "
    "CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS bytes_received, CAST(count(*) AS BIGINT) AS sessions "
    "FROM detail GROUP BY src_ip) "
    "SELECT CAST(row_number() OVER (ORDER BY bytes_sent DESC, src_ip) AS BIGINT) AS rank, src_ip, bytes_sent, "
    "bytes_received, sessions FROM s QUALIFY rank <= 10"
)

HOURLY_SERVICE_VOLUME_SQL = _traffic_ctes() + (
    f"SELECT {_HOUR.format('log_time')} AS hour_start, service, CAST(count(*) AS BIGINT) AS sessions, "
    "CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent, "
    "CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS bytes_received "
    "FROM detail WHERE log_time IS NOT NULL GROUP BY 1, 2"
)

PORT_SCAN_SUSPECTS_SQL = _traffic_ctes() + (
    f"SELECT src_ip, {_HOUR.format('log_time')} AS hour_start, CAST(count(DISTINCT dst_port) AS BIGINT) "
    "AS distinct_ports, CAST(count(DISTINCT dst_ip) AS BIGINT) AS distinct_dsts, CAST(count(*) AS BIGINT) AS lines "
    "FROM events WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL AND log_time IS NOT NULL "
    "GROUP BY 1, 2 HAVING count(DISTINCT dst_port) >= 10"
)

SERVICE_MIX_SQL = _traffic_ctes() + (
    ", s AS (SELECT service, CAST(count(*) AS BIGINT) AS sessions, "
    "CAST(sum(coalesce(bytes_sent, 0) + coalesce(bytes_received, 0)) AS BIGINT) AS bytes_total "
    "FROM detail GROUP BY service) "
    "SELECT service, sessions, bytes_total, sessions / sum(sessions) OVER () AS session_share, "
    "CASE WHEN sum(bytes_total) OVER () = 0 THEN NULL ELSE bytes_total / sum(bytes_total) OVER () END "
    "AS byte_share FROM s"
)

SESSION_ID_REUSE_SQL = _traffic_ctes() + (
    "SELECT session_id, CAST(count(DISTINCT (src_ip, dst_ip, src_port, dst_port, protocol)) AS BIGINT) "
    "AS connections, CAST(count(*) AS BIGINT) AS lines, min(log_time) AS first_log_time, "
    "max(log_time) AS last_log_time FROM complete GROUP BY session_id "
    "HAVING count(DISTINCT (src_ip, dst_ip, src_port, dst_port, protocol)) >= 2"
)

SESSION_SPANS_SQL = _traffic_ctes() + (
    f"SELECT {_KEY}, CAST(count(*) AS BIGINT) AS lines, min(log_time) AS first_log_time, "
    "max(log_time) AS last_log_time, date_diff('second', min(log_time), max(log_time)) AS span_s, "
    "max(bytes_sent) AS max_bytes_sent, max(bytes_received) AS max_bytes_received "
    f"FROM complete GROUP BY {_KEY}"
)

DEVICE_TIMEZONES_SQL = (
    f"WITH {_fields_cte('traffic_lines', ('devname', 'tz'))} "
    "SELECT devname, tz, CAST(count(*) AS BIGINT) AS lines, "
    r"CASE WHEN regexp_full_match(tz, '[+-]\d\d00') THEN 'UTC' || substr(tz, 1, 1) || "
    "CAST(CAST(substr(tz, 2, 2) AS INTEGER) AS VARCHAR) END AS label FROM fields GROUP BY devname, tz"
)

EVENTS_UTC_SQL = _traffic_ctes() + (
    "SELECT line_id, log_time, tz, CASE WHEN "
    r"regexp_full_match(tz, '[+-]\d{4}') THEN log_time - (CASE WHEN substr(tz, 1, 1) = '-' THEN -1 ELSE 1 END) * "
    "(CAST(substr(tz, 2, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr(tz, 4, 2) AS INTEGER) * INTERVAL 1 MINUTE) "
    "END AS utc_time FROM events"
)

SESSION_RATES_SQL = _traffic_ctes() + (
    f"SELECT {_KEY}, duration_s, bytes_sent + bytes_received AS bytes_total, "
    "CAST(bytes_sent + bytes_received AS DOUBLE) / duration_s AS bytes_per_s FROM detail "
    "WHERE duration_s > 0 AND bytes_sent IS NOT NULL AND bytes_received IS NOT NULL"
)

POLICY_HIT_COUNTS_SQL = _traffic_ctes(extra_keys=("policyid",)).replace(
    "\"policyid\" DESC NULLS LAST", f"{_int('policyid')} DESC NULLS LAST"
) + (
    f"SELECT {_int('policyid')} AS policy_id, CAST(count(*) AS BIGINT) AS sessions, "
    "CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent, "
    "CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS bytes_received, max(log_time) AS last_used "
    "FROM detail GROUP BY 1"
)

SERVICE_PROTOCOL_CUBE_SQL = _traffic_ctes() + (
    "SELECT service, protocol, CAST(count(*) AS BIGINT) AS sessions, "
    "CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent, "
    "CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS bytes_received FROM detail GROUP BY CUBE (service, protocol)"
)

SUBNET_ROLLUP_SQL = _traffic_ctes() + (
    r", v AS (SELECT string_split(src_ip, '.') AS p, * FROM detail WHERE regexp_full_match(src_ip, '\d+\.\d+\.\d+\.\d+')), "
    "ok AS (SELECT * FROM v WHERE list_bool_and(list_transform(p, lambda x: TRY_CAST(x AS INTEGER) <= 255))), "
    "lv AS (SELECT 8 AS level, p[1] AS prefix, * FROM ok UNION ALL SELECT 16, p[1] || '.' || p[2], * FROM ok "
    "UNION ALL SELECT 24, p[1] || '.' || p[2] || '.' || p[3], * FROM ok UNION ALL SELECT 0, '', * FROM ok) "
    "SELECT CAST(level AS INTEGER) AS level, prefix, CAST(count(*) AS BIGINT) AS sessions, "
    "CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent, "
    "CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS bytes_received FROM lv GROUP BY 1, 2"
)

CROSS_DEVICE_SESSIONS_SQL = _traffic_ctes() + (
    f"SELECT {_KEY}, CAST(count(DISTINCT devname) AS BIGINT) AS devices, CAST(count(*) AS BIGINT) AS lines, "
    "arg_min(devname, (log_time IS NULL, log_time, pos, line_id)) AS first_device "
    f"FROM complete GROUP BY {_KEY} HAVING count(DISTINCT devname) >= 2"
)

LATE_LINES_SQL = _traffic_ctes() + (
    ", t AS (SELECT line_id, source, pos, log_time, max(log_time) OVER (PARTITION BY source ORDER BY pos "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_time FROM events WHERE log_time IS NOT NULL) "
    "SELECT line_id, source, log_time, max_prior_time, date_diff('second', log_time, max_prior_time) AS lateness_s "
    "FROM t WHERE date_diff('second', log_time, max_prior_time) > 600"
)

LOG_GAPS_SQL = (
    f"WITH {_fields_cte('traffic_lines', ('devname', 'date', 'time'))}, "
    f"t AS (SELECT DISTINCT devname, {_time('date', 'time')} AS t FROM fields WHERE devname IS NOT NULL), "
    "p AS (SELECT devname, t AS gap_start, lead(t) OVER (PARTITION BY devname ORDER BY t) AS gap_end "
    "FROM t WHERE t IS NOT NULL) "
    "SELECT devname, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_s FROM p "
    "WHERE date_diff('second', gap_start, gap_end) > 3600"
)

THREAT_IP_TRAFFIC_SQL = _traffic_ctes() + (
    ", " + _vpn_ctes()[len("WITH "):].replace("fields AS", "vfields AS").replace("FROM fields", "FROM vfields")
    .replace("events AS", "vevents AS").replace("FROM events", "FROM vevents").replace("logins AS", "logins AS")
    + f", threats AS (SELECT * FROM ({_VPN_SUMMARY_SELECT}) WHERE total_failures >= 20) "
    f"SELECT {_EVENT_COLS}, CASE WHEN td.remote_ip IS NOT NULL THEN dst_ip ELSE src_ip END AS threat_ip, "
    "coalesce(td.total_failures, ts.total_failures) AS threat_failures FROM detail "
    "LEFT JOIN threats td ON td.remote_ip = detail.dst_ip LEFT JOIN threats ts ON ts.remote_ip = detail.src_ip "
    "WHERE td.remote_ip IS NOT NULL OR ts.remote_ip IS NOT NULL"
)

# -------------------------------------------------------------- records ----

UNION_LOGS_SQL = _traffic_ctes() + (
    f"SELECT 'lines' AS origin, line_id AS row_id, {_EVENT_COLS} FROM events UNION ALL "
    f"SELECT 'records', record_id, {_typed_traffic('traffic_records')} FROM traffic_records "
    "WHERE sessionid IS NOT NULL AND srcip IS NOT NULL AND dstip IS NOT NULL"
)

TRAFFIC_REPORT_FROM_RECORDS_SQL = (
    f"WITH events AS (SELECT {_typed_traffic('traffic_records')} FROM traffic_records "
    "WHERE sessionid IS NOT NULL AND srcip IS NOT NULL AND dstip IS NOT NULL), "
    "complete AS (SELECT * FROM events WHERE session_id IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL "
    "AND src_port IS NOT NULL AND dst_port IS NOT NULL AND protocol IS NOT NULL), "
    f"detail AS (SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY {_KEY} "
    "ORDER BY log_time DESC NULLS FIRST, duration_s DESC NULLS LAST, bytes_sent DESC NULLS LAST, "
    "bytes_received DESC NULLS LAST, service DESC NULLS LAST) = 1) " + _TRAFFIC_SUMMARY_SELECT
)

# -------------------------------------------------------------- reports ----

VPN_REPORT_CSV_SQL = VPN_SUMMARY_SQL
TRAFFIC_REPORT_CSV_SQL = TRAFFIC_SUMMARY_SQL

_DEDUP_VPN = (
    "(SELECT * FROM vpn_lines QUALIFY row_number() OVER (PARTITION BY line ORDER BY source, pos, line_id) = 1)"
)
_DEDUP_TRAFFIC = (
    "(SELECT * FROM traffic_lines QUALIFY row_number() OVER (PARTITION BY line ORDER BY source, pos, line_id) = 1)"
)
VPN_REPORT_DEDUP_SQL = _vpn_ctes(table=_DEDUP_VPN) + _VPN_SUMMARY_SELECT
TRAFFIC_REPORT_DEDUP_SQL = _traffic_ctes().replace("FROM traffic_lines", f"FROM {_DEDUP_TRAFFIC}", 1) + (
    _TRAFFIC_SUMMARY_SELECT
)
