"""Models trained on the data lake: delivery zones and times, payment risk and recommendations."""
