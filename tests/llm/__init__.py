"""Tests for the corpus operators. All text defined in these tests is synthetic."""
