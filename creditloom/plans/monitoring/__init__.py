"""Monitor the ranking performance, calibration and input drift of model releases."""
