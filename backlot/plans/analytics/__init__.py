"""Analytics jobs for careers, casts and studio output."""
