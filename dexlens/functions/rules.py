"""Rule-based risk scoring.

A risk score adds one point per rule that holds; a rule whose input is NULL
adds nothing.  NaN compares above every threshold.  Rules are plain Column
expressions, so they run inside whole-stage code generation and callers can
supply their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dexlens.functions.periods import as_of_column

# Thresholds of the risk rules, as the project defines them.
CPU_LIMIT_DEVICE = 85
RAM_LIMIT_DEVICE = 85
CPU_LIMIT_APP = 80
RAM_LIMIT_APP = 80
CRASH_RATE_LIMIT = 0.3
BOOT_AGE_DAYS = 90
MIN_RISK_SCORE = 2


def points(rules: Sequence[Column]) -> Column:
    """Sum of one point per true rule; NULL counts as not true."""
    total = F.lit(0)
    for rule in rules:
        total = total + F.when(rule, 1).otherwise(0)
    return total.cast("int")


def boot_age_days(last_boot: Column, as_of=None) -> Column:
    """Calendar days from the (UTC) date of ``last_boot`` to ``as_of``, whatever the session time zone."""
    boot_day = F.floor(F.unix_seconds(last_boot) / 86400)
    return F.unix_date(as_of_column(as_of)) - boot_day


def device_rules(as_of=None, prefix: str = "") -> list[Column]:
    """Unencrypted, not rebooted for more than 90 days before as_of, CPU over 85, RAM over 85."""
    p = prefix
    return [
        F.col(f"{p}is_encrypted") == F.lit(False),
        boot_age_days(F.col(f"{p}last_boot"), as_of) > BOOT_AGE_DAYS,
        F.col(f"{p}cpu_usage") > CPU_LIMIT_DEVICE,
        F.col(f"{p}ram_usage") > RAM_LIMIT_DEVICE,
    ]


def app_rules(prefix: str = "") -> list[Column]:
    """CPU over 80, RAM over 80, crash rate over 0.3."""
    p = prefix
    return [
        F.col(f"{p}cpu_consumption") > CPU_LIMIT_APP,
        F.col(f"{p}ram_consumption") > RAM_LIMIT_APP,
        F.col(f"{p}crash_rate") > CRASH_RATE_LIMIT,
    ]


def user_device_rules(prefix: str = "") -> list[Column]:
    """The device half of the at-risk-user rules: CPU over 85, RAM over 85, unencrypted."""
    p = prefix
    return [
        F.col(f"{p}cpu_usage") > CPU_LIMIT_DEVICE,
        F.col(f"{p}ram_usage") > RAM_LIMIT_DEVICE,
        F.col(f"{p}is_encrypted") == F.lit(False),
    ]


def user_app_rules(prefix: str = "") -> list[Column]:
    """The application half of the at-risk-user rules: crash rate over 0.3."""
    return [F.col(f"{prefix}crash_rate") > CRASH_RATE_LIMIT]
