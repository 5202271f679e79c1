"""Segmentation, anomaly, forecasting and alerting models with distributed training and scoring."""
