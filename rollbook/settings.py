"""Job configuration: reporting dates, codes and thresholds.

Settings are validated on construction, so a misconfigured run fails before any table is read.
"""

from __future__ import annotations

import calendar
import tomllib
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import pairwise

ONE_DAY = timedelta(days=1)

_MONTH_NAMES = "january february march april may june july august september october november december".split()


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def shift_months(day: date, months: int) -> date:
    """Shift a date by ``months``, clamping to the target month. Month-ends map to month-ends."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(date(year, month + 1, 1))
    return (
        last_day
        if day == month_end(day)
        else last_day.replace(day=min(day.day, last_day.day))
    )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(f"Inconsistent settings: {message}")


def _require_type(expected_type: type, label: str, *values: object) -> None:
    _require(
        all(type(value) is expected_type for value in values),
        f"{label} must be {expected_type.__name__} values",
    )


@dataclass(frozen=True)
class Scope:
    """Filters that select the snapshot rows included in the reports.

    The defaults include the two retail deal types and exclude the head office and lending
    programmes whose description contains "collateral sale".
    """

    deal_types: tuple[int, ...] = (355, 356)
    excluded_offices: tuple[int, ...] = (1,)
    excluded_label: str = "Реализация залога"

    def __post_init__(self) -> None:
        _require_type(
            int, "deal types and offices", *self.deal_types, *self.excluded_offices
        )
        _require(len(self.deal_types) > 0, "at least one deal type is needed")
        _require(
            self.excluded_label != "",
            "an empty excluded label would exclude every loan",
        )


@dataclass(frozen=True)
class CurePeriods:
    """The two consecutive periods that the cure report compares. ``end`` is the cutoff date."""

    p1_start: date = date(2026, 4, 1)
    p2_start: date = date(2026, 5, 1)
    end: date = date(2026, 5, 26)

    def __post_init__(self) -> None:
        _require_type(date, "period bounds", self.p1_start, self.p2_start, self.end)
        _require(
            self.p1_start < self.p2_start <= self.end,
            "p1_start < p2_start <= end must hold",
        )

    @property
    def baseline(self) -> date:
        """The day before the first period, used only to determine each loan's starting DPD."""
        return self.p1_start - ONE_DAY

    @property
    def p1_end(self) -> date:
        return self.p2_start - ONE_DAY


@dataclass(frozen=True)
class InflowWindow:
    """The observation window and the opening date that fixes its cohort and exchange rates."""

    opening_date: date = date(2026, 4, 30)
    start: date = date(2026, 5, 1)
    end: date = date(2026, 5, 31)

    def __post_init__(self) -> None:
        _require_type(date, "window bounds", self.opening_date, self.start, self.end)
        _require(
            self.opening_date < self.start <= self.end,
            "opening_date < start <= end must hold",
        )

    @property
    def month_name(self) -> str:
        """The lowercase English name of the month in which the window ends."""
        return _MONTH_NAMES[self.end.month - 1]

    @classmethod
    def of_month(cls, day: date) -> InflowWindow:
        """Create a window for the calendar month of ``day``, opening on the previous month-end."""
        month_start = day.replace(day=1)
        return cls(month_start - ONE_DAY, month_start, month_end(month_start))


@dataclass(frozen=True)
class Settings:
    """All configurable job parameters.

    Attributes:
        thresholds: the lowest DPD of each delinquency bucket.
        roll_step: the increase in a loan's bucket threshold, in days, required to count as a roll.
        default_dpd: the DPD at or above which a loan counts as defaulted.
        gone_after_days: the days a branch must report without a loan before it counts as exited.
        cutover: the first day on which balances come from the snapshot, not the legacy system.
        local_currency: the currency excluded from daily revaluation.
        fact_branches: branches without daily snapshots; inflow reads their DPD from the fact table.
        labels_follow_month: whether the new-entry status label uses the report month, not May.
    """

    scope: Scope = Scope()
    periods: CurePeriods = CurePeriods()
    window: InflowWindow = InflowWindow()
    thresholds: tuple[int, ...] = (1, 31, 61, 91, 121, 151, 181)
    roll_step: int = 30
    default_dpd: int = 91
    gone_after_days: int = 7
    cutover: date = date(2026, 4, 15)
    local_currency: int = 0
    fact_branches: tuple[int, ...] = (1158,)
    labels_follow_month: bool = False

    def __post_init__(self) -> None:
        day_counts = (
            *self.thresholds,
            self.roll_step,
            self.default_dpd,
            self.gone_after_days,
        )
        _require_type(int, "day counts", *day_counts)
        _require_type(
            int, "currency and branch codes", self.local_currency, *self.fact_branches
        )
        _require_type(date, "cut-over days", self.cutover)
        _require_type(bool, "switches", self.labels_follow_month)
        _require(len(self.thresholds) > 0, "at least one threshold is needed")
        _require(
            min(day_counts) > 0, "thresholds and other day counts must be positive"
        )
        _require(
            all(low < high for low, high in pairwise(self.thresholds)),
            "thresholds must rise",
        )

    def for_month(self, day: date, cutoff: date | None = None) -> Settings:
        """Return a copy for the month of ``day``; the cure cutoff defaults to the month-end."""
        window = InflowWindow.of_month(day)
        periods = CurePeriods(
            shift_months(window.start, -1), window.start, cutoff or window.end
        )
        return replace(self, periods=periods, window=window)

    def with_cutoff(self, cutoff: date) -> Settings:
        """Return a copy with the second cure period ending on ``cutoff``."""
        return replace(self, periods=replace(self.periods, end=cutoff))

    def months_back(self, months: int) -> Settings:
        """Return a copy with the cure periods and inflow window shifted back by ``months``."""

        def shift_back(dates: CurePeriods | InflowWindow) -> CurePeriods | InflowWindow:
            return type(dates)(
                *(shift_months(day, -months) for day in vars(dates).values())
            )

        return replace(
            self, periods=shift_back(self.periods), window=shift_back(self.window)
        )

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML. Keys and tables match the field names and are all optional."""
        return _from_config_table(cls, tomllib.loads(text))


_SECTIONS = {"scope": Scope, "periods": CurePeriods, "window": InflowWindow}


def _from_config_table(config_cls: type, config: dict) -> object:
    unknown_keys = sorted(config.keys() - config_cls.__dataclass_fields__.keys())
    _require(not unknown_keys, f"unknown keys {unknown_keys}")
    fields = {}
    for key, value in config.items():
        if key in _SECTIONS:
            fields[key] = _from_config_table(_SECTIONS[key], value)
        else:
            fields[key] = tuple(value) if isinstance(value, list) else value
    return config_cls(**fields)


DEFAULTS = Settings()
