"""Graph analysis of stars and the movies they share."""
