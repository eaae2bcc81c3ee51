"""Tests for the playmart library."""
