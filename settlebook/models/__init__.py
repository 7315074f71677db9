"""Models fitted on order and payout history: risk scores, wait times, forecasts and anomaly detection."""
