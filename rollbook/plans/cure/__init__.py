"""Cure report jobs: each loan's bucket entries in two periods, and whether it rolled forward."""
