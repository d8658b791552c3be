"""Tests for the weirline library."""
