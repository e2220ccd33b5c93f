"""Writers for reports and snapshots."""
