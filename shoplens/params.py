"""Task parameters of the batch reports.

An unset (``None``) or empty parameter disables its condition, as in the task
settings the reports were designed around.
"""

from __future__ import annotations

from dataclasses import dataclass

# The default target page flow of the conversion report.
DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)

# Inclusive day span of the shop log the reports are run over by default.
DEFAULT_START_DATE = "2026-03-01"
DEFAULT_END_DATE = "2026-03-28"


@dataclass(frozen=True)
class SessionFilter:
    """Optional user and session conditions of the session report."""

    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    sex: str | None = None
    keywords: tuple[str, ...] = ()
    category_ids: tuple[int, ...] = ()


# Ages 20 to 50, every other condition empty.
DEFAULT_FILTER = SessionFilter(start_age=20, end_age=50)


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of ``yyyy-MM-dd`` day partitions."""

    start_date: str | None = DEFAULT_START_DATE
    end_date: str | None = DEFAULT_END_DATE


ALL_DATES = DateRange(None, None)


@dataclass(frozen=True)
class AdStreamSettings:
    """Settings of the ad-click stream and its batch form."""

    threshold: int = 100
    batch_seconds: int = 5
    top_k: int = 3
    dedup_delay: str = "1 hour"
