"""Composed DataFrame plans: warehouse loads, anomaly detection, reports and checks."""
