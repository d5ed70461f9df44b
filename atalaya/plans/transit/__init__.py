"""Data warehouse for a bus operator: trips, spare parts, repairs and shifts."""
