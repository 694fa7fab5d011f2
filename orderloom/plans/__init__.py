"""The daily pipeline: three tasks that communicate only through persisted files."""
