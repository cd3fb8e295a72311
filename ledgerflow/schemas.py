"""Table schemas, keys and text length limits of the account-activity data.

The base tables are the raw snapshots a crypto exchange hands to the load
jobs; the marts are the daily summary tables built from them. Ids are widened
to 64-bit integers and amounts are 8-byte doubles (Spark's FLOAT is 4 bytes,
which would lose precision).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("user_id", StringType()))

DEPOSIT = _schema(
    ("id", LongType()),
    ("event_timestamp", TimestampNTZType()),
    ("user_id", StringType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("tx_status", StringType()),
)

WITHDRAWALS = _schema(
    ("id", LongType()),
    ("event_timestamp", TimestampNTZType()),
    ("user_id", StringType()),
    ("amount", DoubleType()),
    ("interface", StringType()),
    ("currency", StringType()),
    ("tx_status", StringType()),
)

USER_EVENTS = _schema(
    ("id", LongType()),
    ("event_timestamp", TimestampNTZType()),
    ("user_id", StringType()),
    ("event_name", StringType()),
)

BASE_TABLES: dict[str, StructType] = {
    "users": USERS,
    "deposit": DEPOSIT,
    "withdrawals": WITHDRAWALS,
    "user_events": USER_EVENTS,
}

FACT_TABLES = ("deposit", "withdrawals", "user_events")
TRANSACTION_TABLES = ("deposit", "withdrawals")

# Longest allowed value, in characters, of each limited text column.
LENGTH_LIMITS: dict[str, int] = {
    "user_id": 40,
    "currency": 10,
    "interface": 10,
    "tx_status": 50,
    "event_name": 50,
}

CURRENCIES = _schema(("currency", StringType()))

MOVEMENT_STATS = _schema(
    ("user_id", StringType()),
    ("date", DateType()),
    ("currency", StringType()),
    ("num_dp", LongType()),
    ("total_amount_dp", DoubleType()),
    ("num_wd", LongType()),
    ("total_amount_wd", DoubleType()),
)

USER_BALANCE = _schema(
    ("user_id", StringType()),
    ("date", DateType()),
    ("num_dp_total", LongType()),
    ("amount_dp_total", DoubleType()),
    ("num_wd_total", LongType()),
    ("amount_wd_total", DoubleType()),
)

CURRENCY_BALANCE = _schema(
    ("currency", StringType()),
    ("date", DateType()),
    ("num_dp_total", LongType()),
    ("amount_dp_total", DoubleType()),
    ("num_wd_total", LongType()),
    ("amount_wd_total", DoubleType()),
)

LOGIN_STATS = _schema(
    ("user_id", StringType()),
    ("date", DateType()),
    ("num_login", LongType()),
    ("last_login", TimestampNTZType()),
)

USER_STATUS = _schema(
    ("user_id", StringType()),
    ("date", DateType()),
    ("status", StringType()),
)

MOVEMENT_STATS_NUMBERED = StructType(
    [StructField("id", LongType(), True)] + list(MOVEMENT_STATS.fields)
)

# Each user's latest login up to the end of ``date``, kept so that daily runs need not read all events.
LOGIN_HISTORY = _schema(
    ("user_id", StringType()),
    ("date", DateType()),
    ("seed_login", TimestampNTZType()),
    ("seen_entry", LongType()),
)

# The permanent id of each movement_stats row; ``side`` tells apart rows whose user or currency is null.
MOVEMENT_IDS = _schema(
    ("user_id", StringType()),
    ("date", DateType()),
    ("currency", StringType()),
    ("side", StringType()),
    ("id", LongType()),
)

MART_SCHEMAS: dict[str, StructType] = {
    "movement_stats": MOVEMENT_STATS,
    "user_balance": USER_BALANCE,
    "currency_balance": CURRENCY_BALANCE,
    "login_stats": LOGIN_STATS,
    "user_status": USER_STATUS,
    "movement_stats_numbered": MOVEMENT_STATS_NUMBERED,
    "movement_ids": MOVEMENT_IDS,
    "login_history": LOGIN_HISTORY,
}

# The five daily marts (``movement_stats_numbered`` is the optional copy of
# movement_stats with surrogate ids), in the order a run builds them: movement_stats first,
# because the two balance marts are derived from it.
MARTS = ("movement_stats", "user_balance", "currency_balance", "login_stats", "user_status")

# Labels of user_status.
ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"

# The event name that counts as a login (exact, case-sensitive).
LOGIN_EVENT = "login"
