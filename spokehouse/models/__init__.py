"""Models for regression, forecasting, segmentation and risk scoring.

Predictive jobs take a ``cutoff`` date. They train only on data before the cutoff and return the
actual outcome alongside each prediction, so every run is also a backtest.
"""
