"""Delay-model preprocessing, boosted-tree classifier and model store."""
