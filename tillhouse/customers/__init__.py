"""Customer analytics: features, segmentation and churn."""
