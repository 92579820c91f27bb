"""Supply planning: shipment forecasts, reorder quantities and stock policies."""
