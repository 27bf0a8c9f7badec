"""Readers and writers of the raw formats: history export files, the song catalogue, play
statistics, saved lyrics and lyrics lookups."""
