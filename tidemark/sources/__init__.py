"""Readers for the ordered feeds: typed tables, raw landing lines, text files and streams."""

from tidemark.sources.tables import FEED_SCHEMAS, read_feed, read_table
from tidemark.sources.text import read_lines

__all__ = ["FEED_SCHEMAS", "read_feed", "read_table", "read_lines"]
