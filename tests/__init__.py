"""Tests for the keytrail library."""
