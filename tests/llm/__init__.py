"""Tests for the corpus operators and the pipeline that chains them."""
