"""Pipeline jobs that read and write directories: the unify, store and index stages, and incremental updates."""
