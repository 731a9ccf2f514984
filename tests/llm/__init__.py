"""Tests for the corpus operators. All texts, URLs and vectors they generate are synthetic."""
