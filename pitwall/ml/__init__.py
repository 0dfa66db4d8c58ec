"""Finishing-band models: feature preparation, statistics, training and evaluation."""
