"""Reusable DataFrame operators designed to handle data skew."""
