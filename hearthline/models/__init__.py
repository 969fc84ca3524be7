"""Models fitted to cleaned sales: valuation, living area, bidding, submarkets, forecasting and anomaly detection."""
