"""Matching and entity resolution for labels, titles, jobs and companies."""
