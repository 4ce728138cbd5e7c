"""Data sources: API responses in the landing zone and folders of exported tables."""
