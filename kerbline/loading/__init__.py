"""Jobs that load requests from CSV files through staging into the relational tables."""
