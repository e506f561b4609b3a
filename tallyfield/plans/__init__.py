"""Restartable end-to-end pipelines for a scheduler to run: the daily load and the daily model cycle."""
