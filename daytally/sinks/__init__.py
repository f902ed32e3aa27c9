"""Writers for daily tables, CSV files, archives and outboxes."""
