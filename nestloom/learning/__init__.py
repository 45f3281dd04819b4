"""Models that predict missing catalogue data: genres, ratings and related movies."""
