"""Writers for reports, hit files and stored tables."""
