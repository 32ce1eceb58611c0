"""Incremental jobs on Structured Streaming: files landing in a folder are
processed once each, with progress kept under a checkpoint folder."""
