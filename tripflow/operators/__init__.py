"""Skew-resistant DataFrame operators that avoid sending a hot key's rows to a single task."""
