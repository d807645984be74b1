"""Degree, ranking, connected component and distance algorithms for the follow graph."""
