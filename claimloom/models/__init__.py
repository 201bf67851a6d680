"""Models fitted to claims histories."""
