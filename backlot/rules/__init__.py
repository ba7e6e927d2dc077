"""Catalogue business rules, implemented as transformations of a change batch. They do not publish their results."""
