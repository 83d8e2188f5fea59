"""Rating models (dense network, boosted trees, item CF) and their evaluation."""
