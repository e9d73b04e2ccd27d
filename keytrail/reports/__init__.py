"""Analyses of searches, journeys and orders."""
