"""Comparing DataFrames by their rows."""


def rows(df):
    """Rows as a sorted list of tuples (None sorts first)."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))
