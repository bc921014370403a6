"""Tests for the text operators. All texts, people and credentials in them are synthetic."""
