"""Anomaly detectors, each fitted and applied to all series at once."""
