"""Reusable, skew-safe DataFrame operators. No task has to hold all the rows of a hot key."""
