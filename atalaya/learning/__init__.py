"""Distributed model fitting and evaluation on any table of numeric features."""
