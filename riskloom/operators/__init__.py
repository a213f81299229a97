"""Generic DataFrame operations, independent of the call, message and web visit schemas."""
