"""Structured Streaming jobs: live ingest, keyed publishing, demux, state, faults, ledger, windows."""
