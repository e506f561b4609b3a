"""Cleaned cases (silver), dense unit-by-period panels (gold) and their validation rules."""
