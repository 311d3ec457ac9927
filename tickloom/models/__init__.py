"""The arithmetic of the forecasters, applied inside tasks to one bounded block of rows at a time."""
