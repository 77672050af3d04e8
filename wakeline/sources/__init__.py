"""Readers for daily report files and the tables derived from them."""
