"""Incremental maintenance of the daily health table (batch merges and streams)."""
