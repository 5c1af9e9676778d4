"""Batch processing of stakeholder questions, from validation to email-ready responses."""
