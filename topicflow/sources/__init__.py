"""Sources: stored tables, topic folders (batch and streaming), the topic catalog and generators."""
