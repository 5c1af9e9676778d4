"""Machine learning models for customer segmentation, request routing, category suggestion and forecasting."""
