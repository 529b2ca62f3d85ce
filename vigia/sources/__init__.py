"""Readers and writers: raw notifications, climate panel, stored fact, reports."""
