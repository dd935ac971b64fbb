"""Where jobs write, and the JDBC upsert sink."""
