"""Models trained on historical tickets: prediction, forecasting, segmentation and topic modelling."""
