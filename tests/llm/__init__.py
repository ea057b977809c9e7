"""Tests for the text operators. All texts, URLs and chat turns built by these tests are synthetic."""
