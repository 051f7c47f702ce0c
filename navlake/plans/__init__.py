"""Composite jobs: fund summary and publication of documents."""
