"""Table readers, the command feed parser, file listings and JSON export."""
