"""The anomaly model: training data, tuning, model registry, scoring and evaluation."""
