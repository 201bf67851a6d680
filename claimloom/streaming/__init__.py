"""Restartable streaming jobs that incrementally update study tables as claims arrive."""
