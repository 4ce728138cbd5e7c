"""Tests for the corpus operators. All texts, pages and addresses they generate are synthetic."""
