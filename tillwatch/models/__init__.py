"""Fraud models, trained and applied with MLlib."""
