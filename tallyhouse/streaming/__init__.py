"""File-stream ingestion of landing files with checkpoints."""
