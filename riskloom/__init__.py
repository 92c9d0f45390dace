"""Loan portfolio risk and complaint analytics on Apache Spark."""
