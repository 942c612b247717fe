"""Team, player, map and tournament analytics, implemented as DataFrame transformations of the stored tables."""
