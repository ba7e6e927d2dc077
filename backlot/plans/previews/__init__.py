"""Dry runs that preview the effect of a single check, default or edit on a feed or table without publishing."""
