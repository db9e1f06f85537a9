"""Models fitted to the stored tables."""
