"""Jobs that read a source and publish databases."""
