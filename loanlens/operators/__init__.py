"""DataFrame-to-DataFrame operators: rolling features, ranking, binning, calibration, drift, models."""
