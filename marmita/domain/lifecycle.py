"""Order lifecycle statuses and timing."""

# Order statuses in lifecycle sequence.
STAGES = (
    "Order Placed",
    "In Analysis",
    "Accepted",
    "Preparing",
    "Ready for Pickup",
    "Picked Up",
    "Out for Delivery",
    "Delivered",
    "Completed",
)

# Terminal statuses, after which no further events are expected.
CLOSING_STATUSES = ("Completed", "Cancelled")

# Typical range of minutes between consecutive stages (inclusive).
MIN_STEP_MINUTES = 5
MAX_STEP_MINUTES = 15
