"""Algorithms on the overlap graph.

*Edges* are ``src``, ``dst`` rows that list each undirected edge once; *arcs* list it in both
directions. Iterative algorithms materialize their state in scratch space after every step.
"""
