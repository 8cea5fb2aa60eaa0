"""Hiring analytics over the cleaned postings."""
