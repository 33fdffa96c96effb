"""Model-based segmentation, risk prediction and product recommendations."""
