"""Audits of data quality issues in the raw postings and how cleaning handled them."""
