"""Readers for the trajectory tables and archive layouts."""
