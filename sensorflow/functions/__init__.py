"""Column expressions used by the jobs: text parsing, JSON checks, vector math."""
