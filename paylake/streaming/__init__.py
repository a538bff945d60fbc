"""Continuous maintenance of staged tables from raw rows arriving as a stream."""
