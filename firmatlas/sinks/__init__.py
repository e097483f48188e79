"""Output writers. A rerun overwrites existing output only after the new output is complete."""
