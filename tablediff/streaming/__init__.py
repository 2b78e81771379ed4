"""Comparisons kept current while both inputs arrive as streams."""
