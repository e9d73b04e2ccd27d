"""Models trained on the hit log."""
