"""Generic DataFrame operators, independent of the detention data model.

All operators tolerate data skew: a hot key can hold a large share of the rows without sending them all to one task.
"""
