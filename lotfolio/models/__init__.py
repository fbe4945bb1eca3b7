"""Statistical models for forecasting, factor analysis, segmentation and ranking."""
