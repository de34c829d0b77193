"""Tests for the corpus operators. All texts, insults, addresses, numbers and keys in them are synthetic."""
