"""The daily pipeline: clean, load and validate a delivery, then build dimensions and risk marts."""
