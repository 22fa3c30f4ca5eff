"""Tests for the corpus operators. All texts, labels and addresses in these tests are synthetic."""
