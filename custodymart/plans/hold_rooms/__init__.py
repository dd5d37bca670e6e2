"""Hold-room usage measured against the detention standard."""
