"""Reading the feeds and storing the tables the library builds."""

from orderlake.sources.feeds import Feeds, read_csv, read_feed
from orderlake.sources.tables import Workspace, materialize, read_table

__all__ = ["Feeds", "Workspace", "materialize", "read_csv", "read_feed", "read_table"]
