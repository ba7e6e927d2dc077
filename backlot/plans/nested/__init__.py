"""Denormalised tables that store each record's child rows in array columns."""
