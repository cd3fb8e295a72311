"""Ready-to-run jobs: each reads the tables of a folder and returns a DataFrame.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet table per name (``users``, ``deposit``, ``withdrawals``,
``user_events``, ``snapshot_lines``, ``api_payloads``), plus keyword
parameters with the defaults below. Jobs that store marts or tables write to
a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless ``target`` names one, and return what they
stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import movements, payload_schema, payloads, quality
from ledgerflow.operators.cleaning import clean_rows
from ledgerflow.operators.inference import infer_types
from ledgerflow.plans import accounts, ingest, mart_questions, pipeline, questions, restated, rolling
from ledgerflow.plans.marts import MartPlan
from ledgerflow.plans.store import MartStore
from ledgerflow.session import new_run_dir
from ledgerflow.sources import snapshots
from ledgerflow.sources.tables import BaseTables, read_table, table_path

# Default reporting month and day of the bundled jobs.
MONTH_START = dt.date(2024, 3, 1)
MONTH_END = dt.date(2024, 3, 31)
REPORT_DAY = dt.date(2024, 3, 15)


def _tables(spark: SparkSession, source_dir: str) -> BaseTables:
    return BaseTables.read(spark, source_dir)


def _store(spark: SparkSession, purpose: str, target: str | None) -> MartStore:
    return MartStore(spark, target or new_run_dir(spark, purpose))


# -- marts ---------------------------------------------------------------------


def _stored_mart(spark, source_dir, mart, start, end, target) -> DataFrame:
    store = _store(spark, mart, target)
    return pipeline.build_mart(store, _tables(spark, source_dir), mart, start, end)


def movement_stats(spark, source_dir, start=MONTH_START, end=MONTH_END, target=None) -> DataFrame:
    """Daily deposit and withdrawal counts and sums per user and currency, stored by date."""
    return _stored_mart(spark, source_dir, "movement_stats", start, end, target)


def user_balance(spark, source_dir, start=MONTH_START, end=MONTH_END, target=None) -> DataFrame:
    """Every user's gross daily totals, zero-filled, stored by date."""
    return _stored_mart(spark, source_dir, "user_balance", start, end, target)


def currency_balance(spark, source_dir, start=MONTH_START, end=MONTH_END, target=None) -> DataFrame:
    """Every known currency's gross daily totals, zero-filled, stored by date."""
    return _stored_mart(spark, source_dir, "currency_balance", start, end, target)


def login_stats(spark, source_dir, start=MONTH_START, end=MONTH_END, target=None) -> DataFrame:
    """Every user's daily login count and latest login so far, stored by date."""
    return _stored_mart(spark, source_dir, "login_stats", start, end, target)


def user_status(spark, source_dir, start=MONTH_START, end=MONTH_END, target=None) -> DataFrame:
    """ACTIVE or INACTIVE for every user and day, stored by date."""
    return _stored_mart(spark, source_dir, "user_status", start, end, target)


def currencies_refresh(spark, source_dir, target=None) -> DataFrame:
    """Rebuild the currency dimension and return it as stored."""
    tables = _tables(spark, source_dir)
    store = _store(spark, "currencies", target)
    return store.write_currencies(
        movements.currencies(tables.deposit, tables.withdrawals),
        movements.null_currency_rows(tables.deposit, tables.withdrawals),
    )


def daily_marts_run(spark, source_dir, day=REPORT_DAY, target=None) -> DataFrame:
    """The daily job for one day; returns rows stored per mart."""
    store = _store(spark, "daily", target)
    counts = pipeline.run_day(store, _tables(spark, source_dir), day)
    return counts.where(counts.date == day)


def backfill_marts(spark, source_dir, start=MONTH_START, end=MONTH_END, target=None) -> DataFrame:
    """All five marts for every day of a range in one job; rows stored per mart and day."""
    return pipeline.backfill(_store(spark, "backfill", target), _tables(spark, source_dir), start, end)


def scheduled_catchup(spark, source_dir, start=MONTH_START, end=MONTH_END, target=None) -> DataFrame:
    """The daily job run day by day in date order; rows stored per mart and day."""
    store = _store(spark, "catchup", target)
    return pipeline.scheduled_catchup(store, _tables(spark, source_dir), start, end)


def rerun_day(spark, source_dir, day=REPORT_DAY, target=None) -> DataFrame:
    """Run a day, remove its transactions, run it again; what is stored for the day."""
    return pipeline.rerun_day(_store(spark, "rerun", target), _tables(spark, source_dir), day)


def mart_surrogate_ids(spark, source_dir, start=MONTH_START, end=MONTH_END, target=None) -> DataFrame:
    """The range's movement_stats rows stored with consecutive ids above those stored."""
    store = _store(spark, "numbered", target)
    return pipeline.number_movement_stats(store, _tables(spark, source_dir), start, end)


def user_day_profile(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """One wide row per user and day: totals, status and logins."""
    return MartPlan(_tables(spark, source_dir), start, end).sized().user_day_profile()


# -- questions -----------------------------------------------------------------


def active_users(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return questions.active_users(_tables(spark, source_dir), start, end)


def users_without_deposit(spark, source_dir) -> DataFrame:
    return questions.users_without_deposit(_tables(spark, source_dir))


def frequent_depositors(spark, source_dir, day=dt.date(2024, 1, 31), n=5) -> DataFrame:
    return questions.frequent_depositors(read_table(spark, source_dir, "deposit"), day, n)


def last_login(spark, source_dir, day=REPORT_DAY) -> DataFrame:
    return questions.last_login(_tables(spark, source_dir), day)


def logins_between(spark, source_dir, start=dt.date(2024, 3, 8), end=REPORT_DAY) -> DataFrame:
    return questions.logins_between(_tables(spark, source_dir), start, end)


def currencies_deposited(spark, source_dir, day=REPORT_DAY) -> DataFrame:
    return questions.currencies_deposited(_tables(spark, source_dir), day)


def currencies_withdrawn(spark, source_dir, day=REPORT_DAY) -> DataFrame:
    return questions.currencies_withdrawn(_tables(spark, source_dir), day)


def amount_deposited(spark, source_dir, currency="mxn", day=REPORT_DAY) -> DataFrame:
    return questions.amount_deposited(_tables(spark, source_dir), currency, day)


def frequent_depositors_series(spark, source_dir, start=MONTH_START, end=MONTH_END, n=5) -> DataFrame:
    return questions.frequent_depositors_series(read_table(spark, source_dir, "deposit"), start, end, n)


def users_never_logged_in(spark, source_dir) -> DataFrame:
    return questions.users_never_logged_in(_tables(spark, source_dir))


def approx_active_users(spark, source_dir) -> DataFrame:
    return questions.approx_active_users(_tables(spark, source_dir))


def approx_distinct_depositors(spark, source_dir) -> DataFrame:
    return questions.approx_distinct_depositors(_tables(spark, source_dir))


def logged_in_but_inactive(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return questions.logged_in_but_inactive(_tables(spark, source_dir), start, end)


def same_day_round_trips(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return questions.same_day_round_trips(_tables(spark, source_dir), start, end)


def users_active_in_range(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return questions.users_active_in_range(_tables(spark, source_dir), start, end)


def daily_login_totals(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return questions.daily_login_totals(_tables(spark, source_dir), start, end)


def currency_flow_range(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return questions.currency_flow_range(_tables(spark, source_dir), start, end)


def user_flow_range(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return questions.user_flow_range(_tables(spark, source_dir), start, end)


def flow_reconciliation(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return questions.flow_reconciliation(_tables(spark, source_dir), start, end)


def first_activity_day(spark, source_dir) -> DataFrame:
    """Each user's first money-movement day and first login day."""
    return questions.first_activity(_tables(spark, source_dir))


def dormant_users(spark, source_dir, day=REPORT_DAY, idle_days=30) -> DataFrame:
    """Users who moved money before but not in the last ``idle_days`` days."""
    return questions.dormant_users(_tables(spark, source_dir), day, idle_days)


def near_miss_logins(spark, source_dir) -> DataFrame:
    return questions.near_miss_logins(read_table(spark, source_dir, "user_events"))


# -- checks --------------------------------------------------------------------


def exact_duplicate_rows(spark, source_dir) -> DataFrame:
    return quality.exact_duplicate_rows(read_table(spark, source_dir, "deposit"))


def all_null_row_counts(spark, source_dir) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.all_null_row_counts(
        {"users": t.users, "deposit": t.deposit, "withdrawals": t.withdrawals, "user_events": t.user_events}
    )


def primary_key_violations(spark, source_dir) -> DataFrame:
    t = _tables(spark, source_dir)
    return (
        quality.primary_key_violations(t.deposit, "deposit")
        .unionByName(quality.primary_key_violations(t.withdrawals, "withdrawals"))
        .unionByName(quality.primary_key_violations(t.user_events, "user_events"))
    )


def orphan_user_references(spark, source_dir) -> DataFrame:
    t = _tables(spark, source_dir)
    return (
        quality.orphan_references(t.deposit, t.users, "deposit")
        .unionByName(quality.orphan_references(t.withdrawals, t.users, "withdrawals"))
        .unionByName(quality.orphan_references(t.user_events, t.users, "user_events"))
    )


def length_violations(spark, source_dir) -> DataFrame:
    t = _tables(spark, source_dir)
    parts = [
        quality.length_violations(t.table(name), name)
        for name in ("users", "deposit", "withdrawals", "user_events")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def excluded_amount_rows(spark, source_dir) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.excluded_amount_rows(t.deposit, "deposit").unionByName(
        quality.excluded_amount_rows(t.withdrawals, "withdrawals")
    )


def undated_transactions(spark, source_dir) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.undated_transactions(t.deposit, "deposit").unionByName(
        quality.undated_transactions(t.withdrawals, "withdrawals")
    )


# -- roster payloads -----------------------------------------------------------


def payload_roster_messages(spark, source_dir) -> DataFrame:
    return payloads.roster_messages(read_table(spark, source_dir, "api_payloads"))


def payload_counts(spark, source_dir) -> DataFrame:
    return payloads.head_counts(read_table(spark, source_dir, "api_payloads"))


def craft_headcount(spark, source_dir) -> DataFrame:
    return payloads.craft_headcount(read_table(spark, source_dir, "api_payloads"))


def payload_schema_history(spark, source_dir) -> DataFrame:
    """Month by month, the fields and value types of the stored responses, to notice when the API changes."""
    return payload_schema.schema_history(read_table(spark, source_dir, "api_payloads"))


# -- snapshot loads --------------------------------------------------------------


def _lines(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "snapshot_lines")


def _load(spark, source_dir, table, target) -> DataFrame:
    users = None if table == "users" else read_table(spark, source_dir, "users")
    folder = target or new_run_dir(spark, f"load-{table}")
    return ingest.load_snapshot(_lines(spark, source_dir), table, users, folder).rows


def ingest_user_snapshot(spark, source_dir, target=None) -> DataFrame:
    """Distinct user ids of the landed users files (written only when clean)."""
    return _load(spark, source_dir, "users", target)


def ingest_deposit_snapshot(spark, source_dir, target=None) -> DataFrame:
    """Distinct typed rows of the landed deposit files (written only when clean)."""
    return _load(spark, source_dir, "deposit", target)


def ingest_withdrawal_snapshot(spark, source_dir, target=None) -> DataFrame:
    """Distinct typed rows of the landed withdrawals files (written only when clean)."""
    return _load(spark, source_dir, "withdrawals", target)


def ingest_event_snapshot(spark, source_dir, target=None) -> DataFrame:
    """Distinct typed rows of the landed user_events files (written only when clean)."""
    return _load(spark, source_dir, "user_events", target)


def initial_load(spark, source_dir, target=None) -> DataFrame:
    """Load users first, then the three facts; one summary row per table."""
    folder = target or new_run_dir(spark, "initial-load")
    return ingest.initial_load(
        spark, _lines(spark, source_dir), read_table(spark, source_dir, "users"), folder
    )


def landing_violations(spark, source_dir) -> DataFrame:
    """Every landed line that would fail its load, with the reason."""
    return ingest.landing_violations(_lines(spark, source_dir), read_table(spark, source_dir, "users"))


def snapshot_preview(spark, source_dir) -> DataFrame:
    """The first ten data lines of each landed file, raw."""
    return snapshots.preview(_lines(spark, source_dir))


def infer_csv_schema(spark, source_dir) -> DataFrame:
    """Column types of the landed files by their values alone, with the first misfit of each type ruled out."""
    return infer_types(_lines(spark, source_dir).withColumn("table_name", F.split_part("file_name", F.lit("/"), F.lit(2))))


def export_clean_csv(spark, source_dir, target=None) -> DataFrame:
    """Cleaned deposit rows written as headered CSV, read back with the deposit schema."""
    folder = target or new_run_dir(spark, "export-deposit-csv")
    ingest.export_csv(clean_rows(read_table(spark, source_dir, "deposit")), folder)
    return ingest.read_csv(spark, folder, schemas.DEPOSIT)


def _copy_table(spark, source_dir, table, folder) -> None:
    read_table(spark, source_dir, table).write.mode("overwrite").parquet(table_path(folder, table))


def append_landing_batch(spark, source_dir, target=None) -> DataFrame:
    """A copy of deposit with the landed deposit rows appended once."""
    folder = target or new_run_dir(spark, "append-deposit")
    if target is None:
        _copy_table(spark, source_dir, "deposit", folder)
    after, _conflicts = ingest.append_landing_batch(spark, folder, _lines(spark, source_dir), "deposit")
    return after


def merge_transaction_snapshot(spark, source_dir, target=None) -> DataFrame:
    """A copy of withdrawals with the landed withdrawals snapshot merged in by id."""
    folder = target or new_run_dir(spark, "merge-withdrawals")
    if target is None:
        _copy_table(spark, source_dir, "withdrawals", folder)
    try:
        return ingest.merge_snapshot(spark, folder, _lines(spark, source_dir), "withdrawals")
    except ingest.AmbiguousSnapshot:
        stored = read_table(spark, folder, "withdrawals")
        return stored.where(stored.id.isNotNull()).distinct()


def late_affected_days(spark, source_dir) -> DataFrame:
    """Days whose marts the landed batch changes."""
    t = _tables(spark, source_dir)
    return ingest.late_affected_days(_lines(spark, source_dir), t.deposit, t.withdrawals, t.user_events)


# -- accounts, and questions answered from stored marts -------------------------


def running_balance(spark, source_dir) -> DataFrame:
    """Each account's balance per currency after every day with movement."""
    t = _tables(spark, source_dir)
    return accounts.running_balance(t.deposit, t.withdrawals)


def currency_mix_by_user(spark, source_dir, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Each user's share of the amount deposited in each currency."""
    return accounts.currency_mix(_tables(spark, source_dir).deposit, start, end)


def hot_account_report(spark, source_dir, k=10) -> DataFrame:
    """The accounts holding the most rows per table and day."""
    return accounts.hot_accounts(_tables(spark, source_dir), k)


def monthly_retention(spark, source_dir) -> DataFrame:
    """Users still active in the months after their first movement."""
    return accounts.monthly_retention(_tables(spark, source_dir))


def withdrawal_last_login(spark, source_dir) -> DataFrame:
    """Every withdrawal with the latest login before it."""
    t = _tables(spark, source_dir)
    return accounts.withdrawal_last_login(t.withdrawals, t.user_events)


def restated_totals(spark, source_dir) -> DataFrame:
    """How far each day's first reported totals were off, and when the day was complete."""
    return restated.restated_totals(_tables(spark, source_dir))


def rolling_active_users(spark, source_dir, target=None) -> DataFrame:
    """Daily, weekly and monthly active users of every day, estimated from stored daily summaries."""
    store, tables = rolling.summary_store(spark, target or new_run_dir(spark, "active-users")), _tables(spark, source_dir)
    stamps = tables.deposit.select("event_timestamp").union(tables.withdrawals.select("event_timestamp"))
    first, last = stamps.agg(F.min("event_timestamp").cast("date"), F.max("event_timestamp").cast("date")).first()
    if first is not None:
        rolling.store_summaries(store, tables, first, last)
    return rolling.rolling_active_users(store)


def mart_daily_answers(spark, source_dir, start=MONTH_START, end=MONTH_END, currency="mxn", target=None) -> DataFrame:
    """The day-level questions, answered from marts stored for the range."""
    store = _store(spark, "daily-answers", target)
    pipeline.build_range(store, _tables(spark, source_dir), start, end)
    return mart_questions.daily_answers(store, start, end, currency)


def mart_user_answers(spark, source_dir, start=dt.date(2024, 3, 8), end=REPORT_DAY, n=5, target=None) -> DataFrame:
    """The user-level questions, answered from stored marts; movements are stored for all history."""
    store, tables = _store(spark, "user-answers", target), _tables(spark, source_dir)
    first = tables.deposit.unionByName(tables.withdrawals, allowMissingColumns=True).agg(F.min("event_timestamp").cast("date")).first()[0]
    pipeline.build_mart(store, tables, "movement_stats", min(first or start, start), end)
    pipeline.build_mart(store, tables, "login_stats", start, end)
    return mart_questions.user_answers(store, start, end, n)
