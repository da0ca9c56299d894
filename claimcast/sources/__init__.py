"""Readers and writers designed so that an interrupted run does not corrupt data."""
