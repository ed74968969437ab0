"""Record sources: broker topics, file-backed topic archives and storage listings."""

from eventlake.sources.lake import list_files
from eventlake.sources.topics import (
    ENVELOPE,
    read_messages,
    read_topic,
    read_topic_files,
    stage_topic_files,
)

__all__ = ["list_files", "ENVELOPE", "read_messages", "read_topic", "read_topic_files", "stage_topic_files"]
