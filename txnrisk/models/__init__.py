"""Fitting, tuning, calibrating, saving and applying fraud models with MLlib."""
