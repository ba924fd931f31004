"""Training, persistence and scoring of churn models."""
