from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook import DEFAULTS, CurePeriods, InflowWindow, Scope, Settings
from rollbook.settings import month_end, shift_months
from tests.books import day


@pytest.mark.parametrize(
    ("kind", "fields"),
    [
        (CurePeriods, {"p2_start": day("04-01")}),
        (CurePeriods, {"end": day("04-30")}),
        (CurePeriods, {"end": "2026-05-26"}),
        (InflowWindow, {"opening_date": day("05-01")}),
        (InflowWindow, {"end": day("04-30")}),
        (Scope, {"deal_types": ()}),
        (Scope, {"deal_types": ("355",)}),
        (Scope, {"excluded_label": ""}),
        (Settings, {"thresholds": ()}),
        (Settings, {"thresholds": (0, 31)}),
        (Settings, {"thresholds": (1, 61, 31)}),
        (Settings, {"thresholds": (1, 1)}),
        (Settings, {"roll_step": 0}),
        (Settings, {"cutover": datetime(2026, 4, 15, 12)}),
    ],
)
def test_inconsistent_settings_are_rejected(kind, fields):
    with pytest.raises(ValueError, match="Inconsistent settings"):
        kind(**fields)


def test_for_month_sets_cure_periods_and_inflow_window():
    settings = DEFAULTS.for_month(date(2028, 3, 17))
    assert settings.periods == CurePeriods(
        date(2028, 2, 1), date(2028, 3, 1), date(2028, 3, 31)
    )
    assert settings.periods.baseline == date(2028, 1, 31)
    assert settings.window == InflowWindow(
        date(2028, 2, 29), date(2028, 3, 1), date(2028, 3, 31)
    )


def test_months_back_preserves_month_ends_and_cutoff_day():
    previous_month = DEFAULTS.months_back(1)
    assert previous_month.periods == CurePeriods(
        day("03-01"), day("04-01"), day("04-26")
    )
    assert previous_month.window == InflowWindow(
        day("03-31"), day("04-01"), day("04-30")
    )


@given(st.dates(date(1990, 1, 1), date(2090, 1, 1)), st.integers(-60, 60))
def test_shift_months_is_reversible_for_month_ends(base_date, months):
    end = month_end(base_date)
    assert shift_months(shift_months(end, months), -months) == end


def test_toml_overrides_only_specified_keys():
    settings = Settings.from_toml(
        "thresholds = [1, 16]\n[periods]\nend = 2026-05-31\n[scope]\ndeal_types = [400]"
    )
    assert settings == Settings(
        Scope((400,)), CurePeriods(end=day("05-31")), thresholds=(1, 16)
    )


def test_unknown_toml_key_is_rejected():
    with pytest.raises(ValueError, match="cutoff"):
        Settings.from_toml("[periods]\ncutoff = 2026-05-31")


def test_readme_config_matches_defaults():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert Settings.from_toml(readme.split("```toml")[1].split("```")[0]) == DEFAULTS
