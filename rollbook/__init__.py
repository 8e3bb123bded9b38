"""Loan-delinquency analytics over daily portfolio snapshots.

A *loan* is the pair ``(deal_id, branch_id)``, a *loan-day* is a loan on one ``as_of`` date, and
*DPD* means days past due.
"""

from rollbook.settings import DEFAULTS, CurePeriods, InflowWindow, Scope, Settings
from rollbook.sources.book import LoanBook

__all__ = ["DEFAULTS", "CurePeriods", "InflowWindow", "LoanBook", "Scope", "Settings"]
