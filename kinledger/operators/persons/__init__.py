"""The person warehouse: deliveries, staging, dimensions, events and master data."""
