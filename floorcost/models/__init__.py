"""Estimation, forecasting, recommendation and anomaly detection jobs trained on portfolio data."""
