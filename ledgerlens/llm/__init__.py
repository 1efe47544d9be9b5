"""Operators for preparing text corpora: filters, duplicate search, secret
scans, source mixing, page extraction, web archives and tokenisation."""
