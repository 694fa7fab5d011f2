"""Approximate queries using bounded-size sketches and samples, for when exact results are too expensive."""
