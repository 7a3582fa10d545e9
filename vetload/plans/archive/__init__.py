"""Jobs on archived extracts: snapshot selection, text cleaning and change tracking between snapshots."""
