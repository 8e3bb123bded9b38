"""Eligibility, principal balances and attributes at loan-day grain."""
