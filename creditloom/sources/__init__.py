"""Readers for the warehouse and model registry, and storage for job outputs."""
