"""The five daily marts over an inclusive date range, as lazy DataFrames.

A single day and a multi-year backfill share one code path: every mart takes
``(start, end)`` and carries ``date`` in all its keys, so there is one plan
per mart and no loop over days.

``movement_stats`` feeds ``user_balance``, ``currency_balance`` and
``user_status``. Callers that store the marts write it first and pass the
stored table back in (see ``plans.store``), so its shuffles run once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerflow.functions.columns import activity_label, check_range
from ledgerflow.operators import balances, cleaning, logins, movements
from ledgerflow.operators.dense import dense_partitions
from ledgerflow.sources.tables import BaseTables


@dataclass
class MartPlan:
    """Lazy mart builders for one range over one set of base tables."""

    tables: BaseTables
    start: dt.date
    end: dt.date
    dense_partitions: int | None = None

    def __post_init__(self) -> None:
        check_range(self.start, self.end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def users(self) -> DataFrame:
        return cleaning.distinct_users(self.tables.users)

    def sized(self) -> "MartPlan":
        """The same plan with dense partitions sized from the user count (one small job)."""
        if self.dense_partitions is not None:
            return self
        spark = self.tables.users.sparkSession
        members = self.users().count()
        return MartPlan(self.tables, self.start, self.end, dense_partitions(spark, members, self.days))

    def currencies(self) -> DataFrame:
        return movements.currencies(self.tables.deposit, self.tables.withdrawals)

    def movement_stats(self) -> DataFrame:
        return movements.movement_stats(
            self.tables.deposit, self.tables.withdrawals, self.start, self.end
        )

    def user_balance(self, movement_stats: DataFrame | None = None) -> DataFrame:
        ms = self.movement_stats() if movement_stats is None else movement_stats
        return balances.user_balance(ms, self.users(), self.start, self.end, self.dense_partitions)

    def currency_balance(
        self, movement_stats: DataFrame | None = None, currencies: DataFrame | None = None
    ) -> DataFrame:
        ms = self.movement_stats() if movement_stats is None else movement_stats
        cur = self.currencies() if currencies is None else currencies
        return balances.currency_balance(ms, cur, self.start, self.end)

    def user_status(self, user_balance: DataFrame | None = None) -> DataFrame:
        ub = self.user_balance() if user_balance is None else user_balance
        return balances.user_status(ub)

    def login_stats(self, before: DataFrame | None = None) -> DataFrame:
        return logins.login_stats(
            self.tables.user_events, self.users(), self.start, self.end, self.dense_partitions, before=before
        )

    def user_day_profile(self) -> DataFrame:
        """One wide row per user and day: totals, status and logins.

        The sparse totals and login counts are joined first; the dense rows are
        then generated once, so no join of two dense tables is needed.
        """
        totals = balances.user_day_totals(self.movement_stats())
        wide = logins.login_stats(
            self.tables.user_events,
            self.users(),
            self.start,
            self.end,
            self.dense_partitions,
            other_daily=totals,
            other_defaults=balances.ZERO_TOTALS,
        )
        return wide.select(
            "user_id",
            "date",
            *balances.TOTALS,
            activity_label(balances.is_active()).alias("status"),
            "num_login",
            "last_login",
        )
