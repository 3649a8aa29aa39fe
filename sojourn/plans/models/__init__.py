"""Climate, demand and guest models. Predictive models are evaluated on held-out later bookings."""
