"""Reference SQL for the jobs' results, for cross-checking with an independent engine.

Each constant is a plain SQL statement (DuckDB dialect) over the base tables
registered as views under their own names. It states what the job of the
same name returns with its default parameters (the month 2024-03-01 to
2024-03-31, the day 2024-03-15), written the straightforward way: cross
joins for dense tables and full rescans for history. The Spark jobs compute
the same results with plans that scale; the tests compare the two.
"""

from __future__ import annotations

_VALID = (
    "event_timestamp IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0"
)
_MONTH = "CAST(event_timestamp AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"
_CALENDAR = (
    "SELECT CAST(d AS DATE) AS date "
    "FROM range(DATE '2024-03-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)"
)
_USERS = "SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL"


def _flows(table: str, where: str) -> str:
    return f"""
    SELECT user_id, CAST(event_timestamp AS DATE) AS date, currency,
           COUNT(DISTINCT id) AS n, SUM(amount) AS a
    FROM (SELECT DISTINCT * FROM {table}) t
    WHERE {_VALID} AND {where}
    GROUP BY 1, 2, 3"""


def _movements(where: str) -> str:
    return f"""
    SELECT COALESCE(d.user_id, w.user_id) AS user_id,
           COALESCE(d.date, w.date) AS date,
           COALESCE(d.currency, w.currency) AS currency,
           CAST(COALESCE(d.n, 0) AS BIGINT) AS num_dp,
           COALESCE(d.a, 0.0) AS total_amount_dp,
           CAST(COALESCE(w.n, 0) AS BIGINT) AS num_wd,
           COALESCE(w.a, 0.0) AS total_amount_wd
    FROM ({_flows('deposit', where)}) d
    FULL OUTER JOIN ({_flows('withdrawals', where)}) w
      ON d.user_id = w.user_id AND d.date = w.date AND d.currency = w.currency"""


_MONTH_MOVEMENTS = _movements(_MONTH)

_LOGINS = (
    "SELECT DISTINCT * FROM user_events "
    "WHERE event_name = 'login' AND event_timestamp IS NOT NULL"
)

MOVEMENT_STATS = f"SELECT * FROM ({_MONTH_MOVEMENTS}) m"

_USER_TOTALS = f"""
    SELECT user_id, date, SUM(num_dp) AS n_dp, SUM(total_amount_dp) AS a_dp,
           SUM(num_wd) AS n_wd, SUM(total_amount_wd) AS a_wd
    FROM ({_MONTH_MOVEMENTS}) m GROUP BY 1, 2"""

USER_BALANCE = f"""
SELECT u.user_id, c.date,
       CAST(COALESCE(t.n_dp, 0) AS BIGINT) AS num_dp_total, COALESCE(t.a_dp, 0.0) AS amount_dp_total,
       CAST(COALESCE(t.n_wd, 0) AS BIGINT) AS num_wd_total, COALESCE(t.a_wd, 0.0) AS amount_wd_total
FROM ({_USERS}) u CROSS JOIN ({_CALENDAR}) c
LEFT JOIN ({_USER_TOTALS}) t ON t.user_id = u.user_id AND t.date = c.date"""

USER_STATUS = f"""
SELECT user_id, date,
       CASE WHEN num_dp_total > 0 OR num_wd_total > 0 OR amount_dp_total > 0 OR amount_wd_total > 0
            THEN 'ACTIVE' ELSE 'INACTIVE' END AS status
FROM ({USER_BALANCE}) b"""

CURRENCIES_REFRESH = """
SELECT currency FROM (
  SELECT currency FROM deposit UNION SELECT currency FROM withdrawals
) c WHERE currency IS NOT NULL"""

CURRENCY_BALANCE = f"""
SELECT k.currency, c.date,
       CAST(COALESCE(t.n_dp, 0) AS BIGINT) AS num_dp_total, COALESCE(t.a_dp, 0.0) AS amount_dp_total,
       CAST(COALESCE(t.n_wd, 0) AS BIGINT) AS num_wd_total, COALESCE(t.a_wd, 0.0) AS amount_wd_total
FROM ({CURRENCIES_REFRESH}) k CROSS JOIN ({_CALENDAR}) c
LEFT JOIN (
  SELECT currency, date, SUM(num_dp) AS n_dp, SUM(total_amount_dp) AS a_dp,
         SUM(num_wd) AS n_wd, SUM(total_amount_wd) AS a_wd
  FROM ({_MONTH_MOVEMENTS}) m GROUP BY 1, 2
) t ON t.currency = k.currency AND t.date = c.date"""

LOGIN_STATS = f"""
SELECT u.user_id, c.date,
       (SELECT COUNT(DISTINCT l.id) FROM ({_LOGINS}) l
         WHERE l.user_id = u.user_id AND CAST(l.event_timestamp AS DATE) = c.date) AS num_login,
       (SELECT MAX(l.event_timestamp) FROM ({_LOGINS}) l
         WHERE l.user_id = u.user_id AND CAST(l.event_timestamp AS DATE) <= c.date) AS last_login
FROM ({_USERS}) u CROSS JOIN ({_CALENDAR}) c"""

USER_DAY_PROFILE = f"""
SELECT b.user_id, b.date, b.num_dp_total, b.amount_dp_total, b.num_wd_total, b.amount_wd_total,
       s.status, l.num_login, l.last_login
FROM ({USER_BALANCE}) b
JOIN ({USER_STATUS}) s ON s.user_id = b.user_id AND s.date = b.date
JOIN ({LOGIN_STATS}) l ON l.user_id = b.user_id AND l.date = b.date"""

_MONTH_COUNTS = f"""
SELECT 'movement_stats' AS mart, c.date,
       (SELECT COUNT(*) FROM ({_MONTH_MOVEMENTS}) m WHERE m.date = c.date) AS rows
FROM ({_CALENDAR}) c
UNION ALL SELECT 'user_balance', c.date, (SELECT COUNT(*) FROM ({_USERS}) u) FROM ({_CALENDAR}) c
UNION ALL SELECT 'login_stats', c.date, (SELECT COUNT(*) FROM ({_USERS}) u) FROM ({_CALENDAR}) c
UNION ALL SELECT 'user_status', c.date, (SELECT COUNT(*) FROM ({_USERS}) u) FROM ({_CALENDAR}) c
UNION ALL SELECT 'currency_balance', c.date, (SELECT COUNT(*) FROM ({CURRENCIES_REFRESH}) k)
FROM ({_CALENDAR}) c"""

BACKFILL_MARTS = f"SELECT mart, date, CAST(rows AS BIGINT) AS rows FROM ({_MONTH_COUNTS}) x"

SCHEDULED_CATCHUP = BACKFILL_MARTS

DAILY_MARTS_RUN = f"{BACKFILL_MARTS} WHERE date = DATE '2024-03-15'"

RERUN_DAY = f"""
SELECT 'movement_stats' AS mart, CAST(0 AS BIGINT) AS rows, CAST(0 AS BIGINT) AS nonzero_rows
UNION ALL SELECT 'user_balance', (SELECT COUNT(*) FROM ({_USERS}) u), 0
UNION ALL SELECT 'user_status', (SELECT COUNT(*) FROM ({_USERS}) u), 0
UNION ALL SELECT 'currency_balance', (SELECT COUNT(*) FROM ({CURRENCIES_REFRESH}) k), 0
UNION ALL SELECT 'login_stats', (SELECT COUNT(*) FROM ({_USERS}) u),
  (SELECT COUNT(DISTINCT l.user_id) FROM ({_LOGINS}) l
    WHERE l.user_id IN ({_USERS}) AND CAST(l.event_timestamp AS DATE) = DATE '2024-03-15'
      AND l.id IS NOT NULL)"""

_ACTIVE_PAIRS = f"""
SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS date FROM (
  SELECT user_id, event_timestamp FROM deposit WHERE {_VALID}
  UNION ALL SELECT user_id, event_timestamp FROM withdrawals WHERE {_VALID}
) t WHERE user_id IS NOT NULL"""

ACTIVE_USERS = f"""
SELECT c.date, CAST(COUNT(p.user_id) AS BIGINT) AS active_users
FROM ({_CALENDAR}) c
LEFT JOIN ({_ACTIVE_PAIRS}) p ON p.date = c.date AND p.user_id IN ({_USERS})
GROUP BY c.date"""

USERS_WITHOUT_DEPOSIT = f"""
SELECT user_id FROM ({_USERS}) u
WHERE user_id NOT IN (SELECT user_id FROM deposit WHERE {_VALID} AND user_id IS NOT NULL)"""

_DEPOSIT_DAILY = (
    "SELECT user_id, CAST(event_timestamp AS DATE) AS date, currency, COUNT(DISTINCT id) AS n "
    f"FROM (SELECT DISTINCT * FROM deposit) t WHERE {_VALID} AND user_id IS NOT NULL GROUP BY 1, 2, 3"
)

FREQUENT_DEPOSITORS = f"""
SELECT user_id, CAST(SUM(n) AS BIGINT) AS num_deposits
FROM ({_DEPOSIT_DAILY}) d WHERE date <= DATE '2024-01-31'
GROUP BY user_id HAVING SUM(n) > 5"""

FREQUENT_DEPOSITORS_SERIES = f"""
SELECT c.date,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (
          SELECT user_id FROM ({_DEPOSIT_DAILY}) d WHERE d.date <= c.date
          GROUP BY user_id HAVING SUM(n) > 5) f) AS frequent_users
FROM ({_CALENDAR}) c"""

LAST_LOGIN = f"""
SELECT u.user_id, MAX(l.event_timestamp) AS last_login
FROM ({_USERS}) u
LEFT JOIN ({_LOGINS}) l ON l.user_id = u.user_id
  AND CAST(l.event_timestamp AS DATE) <= DATE '2024-03-15'
GROUP BY u.user_id"""

LOGINS_BETWEEN = f"""
SELECT u.user_id, CAST(COALESCE(SUM(d.n), 0) AS BIGINT) AS num_login
FROM ({_USERS}) u
LEFT JOIN (
  SELECT user_id, CAST(event_timestamp AS DATE) AS date, COUNT(DISTINCT id) AS n
  FROM ({_LOGINS}) l
  WHERE CAST(event_timestamp AS DATE) BETWEEN DATE '2024-03-08' AND DATE '2024-03-15'
  GROUP BY 1, 2
) d ON d.user_id = u.user_id
GROUP BY u.user_id"""


def _currencies_on_day(table: str) -> str:
    return f"""
SELECT DATE '2024-03-15' AS date, CAST(COUNT(DISTINCT currency) AS BIGINT) AS num_currencies
FROM {table}
WHERE {_VALID} AND CAST(event_timestamp AS DATE) = DATE '2024-03-15'"""


CURRENCIES_DEPOSITED = _currencies_on_day("deposit")
CURRENCIES_WITHDRAWN = _currencies_on_day("withdrawals")

AMOUNT_DEPOSITED = f"""
SELECT 'mxn' AS currency, DATE '2024-03-15' AS date, COALESCE(SUM(amount), 0.0) AS amount
FROM (SELECT DISTINCT * FROM deposit) t
WHERE {_VALID} AND CAST(event_timestamp AS DATE) = DATE '2024-03-15' AND currency = 'mxn'"""

USERS_NEVER_LOGGED_IN = f"""
SELECT user_id FROM ({_USERS}) u
WHERE user_id NOT IN (SELECT user_id FROM ({_LOGINS}) l WHERE user_id IS NOT NULL)"""

LOGGED_IN_BUT_INACTIVE = f"""
SELECT l.user_id, CAST(l.event_timestamp AS DATE) AS date, CAST(COUNT(DISTINCT l.id) AS BIGINT) AS num_login
FROM ({_LOGINS}) l
WHERE {_MONTH.replace('event_timestamp', 'l.event_timestamp')}
  AND l.user_id IN ({_USERS})
  AND NOT EXISTS (SELECT 1 FROM ({_ACTIVE_PAIRS}) p
                  WHERE p.user_id = l.user_id AND p.date = CAST(l.event_timestamp AS DATE))
GROUP BY 1, 2"""

SAME_DAY_ROUND_TRIPS = f"""
SELECT * FROM ({_MONTH_MOVEMENTS}) m
WHERE user_id IS NOT NULL AND currency IS NOT NULL
  AND (num_dp > 0 OR total_amount_dp > 0) AND (num_wd > 0 OR total_amount_wd > 0)"""

USERS_ACTIVE_IN_RANGE = f"""
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS active_days
FROM ({_ACTIVE_PAIRS}) p
WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND user_id IN ({_USERS})
GROUP BY user_id"""

DAILY_LOGIN_TOTALS = f"""
SELECT c.date, CAST(COALESCE(SUM(d.n), 0) AS BIGINT) AS logins,
       CAST(COUNT(d.user_id) AS BIGINT) AS users_logged_in
FROM ({_CALENDAR}) c
LEFT JOIN (
  SELECT user_id, CAST(event_timestamp AS DATE) AS date, COUNT(DISTINCT id) AS n
  FROM ({_LOGINS}) l WHERE user_id IN ({_USERS}) GROUP BY 1, 2
) d ON d.date = c.date
GROUP BY c.date"""

CURRENCY_FLOW_RANGE = f"""
SELECT k.currency,
       CAST(COALESCE(SUM(m.num_dp), 0) AS BIGINT) AS num_dp_total,
       COALESCE(SUM(m.total_amount_dp), 0.0) AS amount_dp_total,
       CAST(COALESCE(SUM(m.num_wd), 0) AS BIGINT) AS num_wd_total,
       COALESCE(SUM(m.total_amount_wd), 0.0) AS amount_wd_total
FROM ({CURRENCIES_REFRESH}) k LEFT JOIN ({_MONTH_MOVEMENTS}) m ON m.currency = k.currency
GROUP BY k.currency"""

USER_FLOW_RANGE = f"""
SELECT u.user_id,
       CAST(COALESCE(SUM(m.num_dp), 0) AS BIGINT) AS num_dp_total,
       COALESCE(SUM(m.total_amount_dp), 0.0) AS amount_dp_total,
       CAST(COALESCE(SUM(m.num_wd), 0) AS BIGINT) AS num_wd_total,
       COALESCE(SUM(m.total_amount_wd), 0.0) AS amount_wd_total
FROM ({_USERS}) u LEFT JOIN ({_MONTH_MOVEMENTS}) m ON m.user_id = u.user_id
GROUP BY u.user_id"""

FLOW_RECONCILIATION = f"""
SELECT c.date,
  CAST(COALESCE(SUM(m.num_dp), 0) AS BIGINT) AS dp_all,
  COALESCE(SUM(m.total_amount_dp), 0.0) AS amt_dp_all,
  CAST(COALESCE(SUM(m.num_wd), 0) AS BIGINT) AS wd_all,
  COALESCE(SUM(m.total_amount_wd), 0.0) AS amt_wd_all,
  CAST(COALESCE(SUM(CASE WHEN m.user_id IN ({_USERS}) THEN m.num_dp ELSE 0 END), 0) AS BIGINT) AS dp_users,
  COALESCE(SUM(CASE WHEN m.user_id IN ({_USERS}) THEN m.total_amount_dp ELSE 0.0 END), 0.0) AS amt_dp_users,
  CAST(COALESCE(SUM(CASE WHEN m.user_id IN ({_USERS}) THEN m.num_wd ELSE 0 END), 0) AS BIGINT) AS wd_users,
  COALESCE(SUM(CASE WHEN m.user_id IN ({_USERS}) THEN m.total_amount_wd ELSE 0.0 END), 0.0) AS amt_wd_users
FROM ({_CALENDAR}) c
LEFT JOIN ({_MONTH_MOVEMENTS}) m ON m.date = c.date AND m.currency IS NOT NULL
GROUP BY c.date"""

NEAR_MISS_LOGINS = """
SELECT event_name, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM user_events) e
WHERE event_name IS NOT NULL AND event_name <> 'login'
  AND lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')) = 'login'
GROUP BY event_name"""

_FACT_COLUMNS = {
    "deposit": "id, event_timestamp, user_id, amount, currency, tx_status",
    "withdrawals": "id, event_timestamp, user_id, amount, interface, currency, tx_status",
    "user_events": "id, event_timestamp, user_id, event_name",
}


def _all_null(table: str) -> str:
    cols = _FACT_COLUMNS.get(table, "user_id")
    return " AND ".join(f"{c.strip()} IS NULL" for c in cols.split(","))


def _clean(table: str) -> str:
    return f"SELECT DISTINCT * FROM {table} WHERE NOT ({_all_null(table)})"


EXACT_DUPLICATE_ROWS = f"""
SELECT id, event_timestamp, user_id, amount, currency, tx_status, CAST(COUNT(*) AS BIGINT) AS copies
FROM deposit WHERE NOT ({_all_null('deposit')})
GROUP BY ALL HAVING COUNT(*) >= 2"""

ALL_NULL_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM {t} WHERE {_all_null(t)}"
    for t in ("users", "deposit", "withdrawals", "user_events")
)

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, CAST(COUNT(*) AS BIGINT) AS distinct_rows "
    f"FROM ({_clean(t)}) c GROUP BY id HAVING id IS NULL OR COUNT(*) >= 2"
    for t in ("deposit", "withdrawals", "user_events")
)

ORPHAN_USER_REFERENCES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, user_id, CAST(COUNT(*) AS BIGINT) AS rows "
    f"FROM (SELECT DISTINCT * FROM {t}) c "
    f"WHERE user_id IS NOT NULL AND user_id NOT IN ({_USERS}) GROUP BY user_id"
    for t in ("deposit", "withdrawals", "user_events")
)

_LIMITED = [
    ("users", "user_id", 40),
    ("deposit", "user_id", 40), ("deposit", "currency", 10), ("deposit", "tx_status", 50),
    ("withdrawals", "user_id", 40), ("withdrawals", "interface", 10),
    ("withdrawals", "currency", 10), ("withdrawals", "tx_status", 50),
    ("user_events", "user_id", 40), ("user_events", "event_name", 50),
]

LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(COUNT(*) AS BIGINT) AS rows "
    f"FROM {t} WHERE length({c}) > {n} GROUP BY {c}"
    for t, c, n in _LIMITED
)

EXCLUDED_AMOUNT_ROWS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, reason, CAST(COUNT(*) AS BIGINT) AS rows FROM (
      SELECT CASE WHEN amount IS NULL THEN 'null' WHEN isnan(amount) THEN 'nan'
                  WHEN amount = 0 THEN 'zero' WHEN amount < 0 THEN 'negative' END AS reason
      FROM ({_clean(t)}) c) r WHERE reason IS NOT NULL GROUP BY reason"""
    for t in ("deposit", "withdrawals")
)

UNDATED_TRANSACTIONS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, COALESCE(SUM(amount), 0.0) AS amount "
    f"FROM (SELECT DISTINCT * FROM {t}) c "
    f"WHERE event_timestamp IS NULL AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0"
    for t in ("deposit", "withdrawals")
)

FIRST_ACTIVITY_DAY = f"""
SELECT u.user_id,
  (SELECT MIN(CAST(event_timestamp AS DATE)) FROM (
     SELECT user_id, event_timestamp FROM deposit WHERE {_VALID}
     UNION ALL SELECT user_id, event_timestamp FROM withdrawals WHERE {_VALID}) t
   WHERE t.user_id = u.user_id) AS first_movement_day,
  (SELECT MIN(CAST(event_timestamp AS DATE)) FROM ({_LOGINS}) l WHERE l.user_id = u.user_id) AS first_login_day
FROM ({_USERS}) u"""

DORMANT_USERS = f"""
SELECT user_id, last_active_day,
       CAST(DATE '2024-03-15' - last_active_day AS BIGINT) AS days_idle
FROM (
  SELECT user_id, MAX(CAST(event_timestamp AS DATE)) AS last_active_day FROM (
    SELECT user_id, event_timestamp FROM deposit WHERE {_VALID}
    UNION ALL SELECT user_id, event_timestamp FROM withdrawals WHERE {_VALID}) t
  WHERE CAST(event_timestamp AS DATE) <= DATE '2024-03-15' AND user_id IN ({_USERS})
  GROUP BY user_id
) x WHERE last_active_day < DATE '2024-02-15'"""

SNAPSHOT_PREVIEW = """
SELECT file_name, line_no, line FROM snapshot_lines WHERE line_no BETWEEN 2 AND 11"""

_USABLE = "json_valid(payload) AND json_type(payload) = 'OBJECT'"

PAYLOAD_COUNTS = f"""
SELECT payload_id, fetched_at, number, people,
       CASE WHEN number IS NOT NULL AND people IS NOT NULL THEN number = people END AS agrees
FROM (
  SELECT payload_id, fetched_at,
         CASE WHEN {_USABLE} THEN TRY_CAST(json_extract_string(payload, '$.number') AS INTEGER) END AS number,
         CASE WHEN {_USABLE} AND json_type(payload, '$.people') = 'ARRAY'
              THEN CAST(json_array_length(payload, '$.people') AS INTEGER) END AS people
  FROM api_payloads
) t"""

_PEOPLE = f"""
SELECT payload_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item, unnest(items) AS person
FROM (
  SELECT payload_id, json_extract(payload, '$.people[*]') AS items FROM api_payloads
  WHERE {_USABLE} AND json_type(payload, '$.people') = 'ARRAY'
) p"""

PAYLOAD_ROSTER_MESSAGES = f"""
SELECT payload_id, item, name, craft,
       coalesce(name, 'null') || ' is currently in space flying on the ' || coalesce(craft, 'null')
         || '! Hello! :)' AS message
FROM (
  SELECT payload_id, item, json_extract_string(person, '$.name') AS name,
         json_extract_string(person, '$.craft') AS craft
  FROM ({_PEOPLE}) x
) y"""

CRAFT_HEADCOUNT = f"""
SELECT payload_id, json_extract_string(person, '$.craft') AS craft, CAST(COUNT(*) AS BIGINT) AS people
FROM ({_PEOPLE}) x GROUP BY 1, 2"""

INGEST_USER_SNAPSHOT = """
SELECT DISTINCT split_part(line, ',', 1) AS user_id FROM snapshot_lines
WHERE file_name LIKE 'landing/users/%' AND line_no > 1
  AND trim(line) <> '' AND split_part(line, ',', 1) <> ''"""

RESTATED_TOTALS = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, date, currency,
       count(*) FILTER (arrived = date) AS first_rows,
       coalesce(sum(amount) FILTER (arrived = date), 0) AS first_amount,
       count(*) AS final_rows, sum(amount) AS final_amount, max(arrived) AS complete_on
FROM (SELECT *, CASE WHEN id IS NULL THEN date
                     ELSE max(date) OVER (PARTITION BY id IS NULL ORDER BY id) END AS arrived
      FROM (SELECT DISTINCT *, CAST(event_timestamp AS DATE) AS date FROM {t} WHERE {_VALID}))
GROUP BY date, currency"""
    for t in ("deposit", "withdrawals")
)

# Every statement above, by the name of the job whose result it states.
BY_JOB: dict[str, str] = {
    "movement_stats": MOVEMENT_STATS,
    "user_balance": USER_BALANCE,
    "currency_balance": CURRENCY_BALANCE,
    "login_stats": LOGIN_STATS,
    "user_status": USER_STATUS,
    "currencies_refresh": CURRENCIES_REFRESH,
    "daily_marts_run": DAILY_MARTS_RUN,
    "backfill_marts": BACKFILL_MARTS,
    "scheduled_catchup": SCHEDULED_CATCHUP,
    "rerun_day": RERUN_DAY,
    "user_day_profile": USER_DAY_PROFILE,
    "active_users": ACTIVE_USERS,
    "users_without_deposit": USERS_WITHOUT_DEPOSIT,
    "frequent_depositors": FREQUENT_DEPOSITORS,
    "frequent_depositors_series": FREQUENT_DEPOSITORS_SERIES,
    "last_login": LAST_LOGIN,
    "logins_between": LOGINS_BETWEEN,
    "currencies_deposited": CURRENCIES_DEPOSITED,
    "currencies_withdrawn": CURRENCIES_WITHDRAWN,
    "amount_deposited": AMOUNT_DEPOSITED,
    "users_never_logged_in": USERS_NEVER_LOGGED_IN,
    "logged_in_but_inactive": LOGGED_IN_BUT_INACTIVE,
    "same_day_round_trips": SAME_DAY_ROUND_TRIPS,
    "users_active_in_range": USERS_ACTIVE_IN_RANGE,
    "daily_login_totals": DAILY_LOGIN_TOTALS,
    "currency_flow_range": CURRENCY_FLOW_RANGE,
    "user_flow_range": USER_FLOW_RANGE,
    "flow_reconciliation": FLOW_RECONCILIATION,
    "near_miss_logins": NEAR_MISS_LOGINS,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "all_null_row_counts": ALL_NULL_ROW_COUNTS,
    "primary_key_violations": PRIMARY_KEY_VIOLATIONS,
    "orphan_user_references": ORPHAN_USER_REFERENCES,
    "length_violations": LENGTH_VIOLATIONS,
    "excluded_amount_rows": EXCLUDED_AMOUNT_ROWS,
    "undated_transactions": UNDATED_TRANSACTIONS,
    "first_activity_day": FIRST_ACTIVITY_DAY,
    "dormant_users": DORMANT_USERS,
    "snapshot_preview": SNAPSHOT_PREVIEW,
    "payload_counts": PAYLOAD_COUNTS,
    "payload_roster_messages": PAYLOAD_ROSTER_MESSAGES,
    "craft_headcount": CRAFT_HEADCOUNT,
    "ingest_user_snapshot": INGEST_USER_SNAPSHOT,
    "restated_totals": RESTATED_TOTALS,
}
