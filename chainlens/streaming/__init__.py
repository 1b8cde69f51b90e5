"""Incremental upkeep of per-wallet daily tables as event files arrive."""
