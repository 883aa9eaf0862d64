"""Models fitted to stored bars and trades."""
