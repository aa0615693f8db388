"""Keeping reports current while attribute rows arrive as a stream."""
