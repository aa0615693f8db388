"""Composed jobs: the reports, their display form, file exports and the persisted line table."""
