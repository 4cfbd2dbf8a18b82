"""Structured Streaming appenders that keep a warehouse table current."""

from loadwright.streaming.appenders import first_row_per_key_appender, start_new_key_appender

__all__ = ["first_row_per_key_appender", "start_new_key_appender"]
