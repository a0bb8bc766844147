"""Training, persistence and scoring of fare models."""
