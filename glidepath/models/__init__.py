"""Models that correct a flight's best landing estimate."""
