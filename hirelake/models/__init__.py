"""Prediction, segmentation and suggestion models trained on job postings."""
