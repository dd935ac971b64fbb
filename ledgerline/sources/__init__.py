"""Input tables of a dataset folder, file-system helpers and stream readers."""
