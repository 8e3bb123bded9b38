"""Portfolio-level reports: ageing, migration, concentration and connected borrowers."""
