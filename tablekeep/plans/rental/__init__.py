"""Reporting, analytics and data modification jobs for a film rental chain."""
