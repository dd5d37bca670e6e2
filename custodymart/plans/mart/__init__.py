"""The twelve-table data mart: raw tables, lookup tables, the stint fact table and the facility dimensions."""
