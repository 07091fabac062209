"""Writers: replayable file tables, JDBC bulk inserts, JSON messages, views, user sinks."""
