"""Analysis of transfers between facilities."""
