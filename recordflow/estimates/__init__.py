"""Approximate queries with documented error bounds, for when exact reports are too expensive."""
