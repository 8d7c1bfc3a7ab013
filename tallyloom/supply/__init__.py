"""Supply chain reports: item master data, work orders, purchasing and material planning."""
