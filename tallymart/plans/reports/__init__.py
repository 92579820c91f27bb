"""Business reports on sales, inventory and fulfillment."""
