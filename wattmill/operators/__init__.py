"""DataFrame-to-DataFrame transformations, independent of file paths and table storage."""
