"""Structured Streaming jobs: feed ingestion, KPI file ingestion, live scoring
and counts over current observations. Every job keeps its progress (source
offsets and operator state) in a checkpoint folder, so it can be stopped and
restarted without losing or repeating rows."""
