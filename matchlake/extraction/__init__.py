"""Jobs that parse tables of fetched pages into typed rows."""
