"""The inflow report: the share of performing principal that becomes overdue within a month."""
