"""Writers: versioned tables, CSV, JSON documents and JDBC."""
