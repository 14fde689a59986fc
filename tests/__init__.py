"""Tests for the region_risk library."""
