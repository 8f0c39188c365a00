"""Preparation of training text: filters, scans, tokens and de-duplication."""
