"""Readers for line tables, text folders, JSON and XML dumps, and result writers."""
