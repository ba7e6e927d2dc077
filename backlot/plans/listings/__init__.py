"""Small, parameterised queries over whole tables."""
