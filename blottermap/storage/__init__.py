"""Output storage: warehouse tables, JSON documents and scratch space."""
