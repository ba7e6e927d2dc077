"""Catalogue operations: import, publication and restartable multi-stage loads."""
