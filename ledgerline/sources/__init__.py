"""Reading and writing: Bronze order lines, delivered ZIP archives, landed
CSV files and the versioned table store."""
