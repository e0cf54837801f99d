"""Sketch-based approximations for when exact results are too expensive to compute."""
