"""Reading raw feeds and storing layer tables."""

from strata.sources.raw import read_feed, read_feeds
from strata.sources.tables import replace_table, stored_table, table_location

__all__ = ["read_feed", "read_feeds", "replace_table", "stored_table", "table_location"]
