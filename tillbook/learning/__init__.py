"""Models trained on sales history: classification, clustering, recommendation and forecasting."""
