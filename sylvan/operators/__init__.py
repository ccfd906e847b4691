"""Reusable DataFrame operators. Every operator takes and returns DataFrames; fits
return small model objects whose ``transform`` is a narrow projection."""
