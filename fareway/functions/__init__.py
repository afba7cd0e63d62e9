"""Column-level functions: payload decoding and typing, timestamps, pricing,
timelines, text cleaning, email checks and JSON publishing."""
