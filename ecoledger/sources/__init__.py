"""Readers that turn landed files and pages into typed rows."""
