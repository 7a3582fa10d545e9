"""Tests for the vetload library."""
