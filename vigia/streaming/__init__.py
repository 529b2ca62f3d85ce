"""Incremental work: streamed weekly counts, late deliveries and channel alerts."""
