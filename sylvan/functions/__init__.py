"""Column expressions shared by the operators and jobs."""

from sylvan.functions.keys import poisson_draw, row_key, uniform_draw
from sylvan.functions.text import canonical_name, clean_code
from sylvan.functions.grid import Grid, SIGHTING_GRID

__all__ = ["row_key", "uniform_draw", "poisson_draw", "canonical_name", "clean_code",
           "Grid", "SIGHTING_GRID"]
