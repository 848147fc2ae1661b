"""Cleaning recipes and the named jobs built from them."""
