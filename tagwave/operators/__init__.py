"""Lazy DataFrame-to-DataFrame operators over posts."""
