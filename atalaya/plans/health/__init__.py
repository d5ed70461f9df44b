"""Exploration and modelling of coded health questionnaires."""
