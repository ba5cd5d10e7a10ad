"""Daily and weekly table maintenance: snapshot expiration, file cleanup and compaction."""
