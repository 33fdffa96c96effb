"""Customer segmentation: individual classifications, the full result and the published table."""
