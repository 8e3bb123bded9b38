"""Forecasting, provisioning and scoring models estimated from the portfolio's historical data."""
