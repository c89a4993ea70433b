"""Incremental maintenance of trips and aggregates while ticket files arrive."""
