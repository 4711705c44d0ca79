"""General-purpose DataFrame operators that keep task sizes bounded regardless of key skew."""
