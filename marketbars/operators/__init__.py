"""Reusable, skew-resistant DataFrame operators that avoid processing a hot symbol in a single task."""
