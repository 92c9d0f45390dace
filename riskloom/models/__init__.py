"""Statistical models of risk, price and complaint volume, fitted on Spark."""
