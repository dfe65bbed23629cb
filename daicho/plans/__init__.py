"""Jobs that compose operators and update stored tables."""
