"""Distributed primitives that keep task, group and broadcast sizes bounded as the data grows."""
