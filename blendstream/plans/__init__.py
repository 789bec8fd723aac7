"""Named jobs that read a data folder and return their result."""
