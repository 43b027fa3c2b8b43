"""Fitting, validating and recalibrating models."""
