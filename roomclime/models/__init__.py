"""Models built on room history: daily profile clustering, forecasting and anomaly detection.

Features use windows over a room's hourly or daily rows, so the date range bounds partition size.
Models are pooled across all rooms and fitted with MLlib, so they also apply to new rooms.
"""
