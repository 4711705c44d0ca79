"""Prediction, scoring and optimization models built from the logs."""
